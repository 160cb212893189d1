"""Check the graph algorithms against brute-force results on worst-case topologies."""

import itertools
import random

import numpy as np
import pytest

from cellmeter.operators.graph import connected_components, nearest_origins, page_rank
from cellmeter.reports.mobility import antenna_handover_rank
from cellmeter.sql_definitions import load_sql_definitions
from tests.support import LONG, TEXT, assert_rows_equal, make_df, collect_rows, run_sql


def make_nodes_df(spark, nodes):
    return make_df(spark, {"node": TEXT}, [(node,) for node in nodes])


def make_edges_df(spark, edges):
    return make_df(spark, {"source": TEXT, "target": TEXT}, edges)


def solve_page_rank(nodes, edges):
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[nodes.index(source), nodes.index(target)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    return dict(zip(nodes, scores, strict=True))


def test_connected_components_of_long_chain_star_and_isolated_node(spark):
    chain = [f"c{index:04}" for index in range(1500)]
    random.Random(0).shuffle(chain)
    star = [f"s{index}" for index in range(9)]
    edges = [*itertools.pairwise(chain), *(("s5", leaf) for leaf in star), ("s1", "s5")]

    result_df = connected_components(
        make_nodes_df(spark, [*chain, *star, ""]), make_edges_df(spark, edges)
    )
    assert_rows_equal(
        result_df,
        [(node, "c0000") for node in chain]
        + [(node, "s0") for node in star]
        + [("", "")],
    )


def test_assigns_nearest_origin_and_breaks_ties_by_smallest_id(spark):
    edges = [*itertools.pairwise("zbcdaefg"), ("x", "y")]
    result_df = nearest_origins(
        make_nodes_df(spark, "zaq"), make_edges_df(spark, edges)
    )
    assert_rows_equal(
        result_df,
        zip("zbcdaefgq", [0, 1, 2, 1, 0, 1, 2, 3, 0], "zzaaaaaaq", strict=True),
    )


def test_nearest_origins_has_no_depth_limit(spark):
    chain = [str(index) for index in range(60)]
    result_df = nearest_origins(
        make_nodes_df(spark, ["0"]), make_edges_df(spark, itertools.pairwise(chain))
    )
    assert_rows_equal(result_df, [(node, int(node), "0") for node in chain])


def test_page_rank_converges_on_directed_cycles_with_dangling_nodes(spark):
    nodes = list("abcdefgh")
    edges = [
        ("a", "b", 1),
        ("b", "c", 1),
        ("c", "d", 1),
        ("d", "a", 50),
        ("d", "g", 1),
        ("e", "a", 2),
        ("f", "e", 1),
    ]
    scores_df = page_rank(
        make_nodes_df(spark, nodes),
        make_df(spark, {"source": TEXT, "target": TEXT, "weight": LONG}, edges),
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        solve_page_rank(nodes, edges), rel=1e-8
    )


@pytest.mark.parametrize("tables", ["realistic", "awkward"])
def test_antenna_scores_match_exact_page_rank(spark, data_dirs, tables):
    def run_reference_sql(name):
        return collect_rows(run_sql(load_sql_definitions()[name], data_dirs[tables]))

    antennas = [row[0] for row in run_reference_sql("antenna_handover_clusters")]
    expected_scores = solve_page_rank(
        antennas, [row[:3] for row in run_reference_sql("antenna_handovers")]
    )
    assert dict(
        collect_rows(antenna_handover_rank(spark, data_dirs[tables]))
    ) == pytest.approx(expected_scores, rel=1e-8)
