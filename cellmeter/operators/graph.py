"""Graph algorithms implemented as iterative joins. Nodes have a ``node`` column; edges have ``source`` and ``target``.

Each algorithm runs to convergence regardless of graph diameter, and checkpoints its state to shared
storage between passes. This truncates lineage and limits recomputation after executor loss to one pass.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cellmeter.session import (
    SHUFFLE_PARTITIONS_KEY,
    bind_to_session,
    materialize,
    clone_session,
    estimate_max_tasks,
)

_STEPS_PER_PASS = 14
_EDGES_PER_TASK = 50_000
_SALTS = 256


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("target").alias("source"), col("source").alias("target"))
    return edges.select(inline(array(struct("source", "target"), reversed_edge)))


class _MessageRouter:
    """Send each node's state along its outgoing edges and a self-loop with null edge attributes.

    Self-loops let a step read the state only once, so chaining steps into a pass doesn't grow the plan exponentially.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame):
        self_loops = nodes.select(
            col("node").alias("source"), col("node").alias("target")
        )
        self._edges = materialize(
            edges.unionByName(self_loops, allowMissingColumns=True)
        )
        self._sent_by = col("node") == col("source")
        self._receiver = col("target").alias("node")
        max_partitions = int(nodes.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
        num_partitions = min(1 + self._edges.count() // _EDGES_PER_TASK, max_partitions)
        static_plan_conf = {
            "spark.sql.adaptive.enabled": "false",
            SHUFFLE_PARTITIONS_KEY: str(num_partitions),
        }
        self._fixed_session = clone_session(nodes.sparkSession, static_plan_conf)

    def step(self, state: DataFrame, agg_exprs: Sequence[Column]) -> DataFrame:
        """Aggregate the incoming messages for each node."""
        return (
            state.hint("shuffle_hash")
            .join(self._edges, self._sent_by)
            .groupBy(self._receiver)
            .agg(*agg_exprs)
        )

    def finish_pass(self, state: DataFrame) -> DataFrame:
        """Materialize the chained steps as one job. AQE is disabled because every step has the same known size."""
        return bind_to_session(
            materialize(bind_to_session(state, self._fixed_session)), state.sparkSession
        )


def component_labels(undirected_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its connected ``component``, omitting the minimum nodes themselves.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which roughly halve every path in each pass. A node's edges are
    salted to spread the hub of a very large component across many tasks.
    """
    is_descending = col("source") > col("target")
    edges = materialize(_symmetrize_edges(undirected_edges).filter(is_descending))
    num_partitions = estimate_max_tasks(edges, _EDGES_PER_TASK)

    def with_min_neighbour(edges: DataFrame) -> DataFrame:
        salted = edges.withColumn("salt", pmod(xxhash64("target"), lit(_SALTS)))
        min_per_salt = salted.groupBy("source", "salt").agg(
            F.min(least("source", "target")).alias("least")
        )
        min_per_node = min_per_salt.coalesce(num_partitions).withColumn(
            "least", F.min("least").over(Window.partitionBy("source"))
        )
        return salted.join(
            min_per_node.coalesce(num_partitions), ["source", "salt"]
        ).coalesce(num_partitions)

    def is_star_forest(edges: DataFrame) -> bool:
        degrees = (
            _symmetrize_edges(edges)
            .groupBy("source")
            .agg(count("*").alias("degree"), F.min("target").alias("least"))
        )
        return (
            degrees.filter((col("degree") > 1) & (col("least") < col("source")))
            .coalesce(num_partitions)
            .isEmpty()
        )

    while not is_star_forest(edges):
        large_star = with_min_neighbour(_symmetrize_edges(edges)).filter(~is_descending)
        small_star = with_min_neighbour(
            large_star.select(
                col("target").alias("source"), col("least").alias("target")
            )
        )
        new_edges = small_star.select(
            explode(array("source", "target")).alias("source"),
            col("least").alias("target"),
        )
        edges = materialize(
            new_edges.filter(is_descending).distinct().coalesce(num_partitions)
        )
    return edges.select(col("source").alias("node"), col("target").alias("component"))


def connected_components(nodes: DataFrame, undirected_edges: DataFrame) -> DataFrame:
    """Add ``component``: the minimum node in each node's connected component, which may be the node itself."""
    return nodes.join(component_labels(undirected_edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def nearest_origins(origins: DataFrame, undirected_edges: DataFrame) -> DataFrame:
    """Return the nearest ``origin`` and its distance in ``hops`` for each node reachable from an origin.

    Uses a multi-source breadth-first search. Ties go to the smallest origin.
    """
    edges = materialize(_symmetrize_edges(undirected_edges))
    nodes = origins.select("node").union(edges.select("source")).distinct()
    router = _MessageRouter(nodes, edges.withColumn("length", lit(1)))
    nearest = F.min(
        struct((col("hops") + zeroifnull("length")).alias("hops"), "origin")
    )
    agg_exprs = [nearest["hops"].alias("hops"), nearest["origin"].alias("origin")]

    visited = origins.select("node", lit(0).alias("hops"), col("node").alias("origin"))
    depth = 0
    while not visited.filter(col("hops") == depth).isEmpty():
        # Most searches are shallow, so run fewer steps in the early passes.
        for _ in range(min(depth + 3, _STEPS_PER_PASS)):
            visited = router.step(visited, agg_exprs)
            depth += 1
        visited = router.finish_pass(visited)
    return visited


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute each node's PageRank as ``score``. Edges must have a positive ``weight``. Scores sum to 1.

    Redistributing the rank of dangling nodes uniformly only scales the solution, so that term is
    omitted and the scores are normalised at the end.

    Power iteration needs over a hundred joins. Chebyshev acceleration varies the step size and needs
    a third as many when most edges are bidirectional. It can do worse on other graphs; in that case
    the pass is discarded and the algorithm falls back to power iteration, which always converges.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    transition_weight = (damping * col("weight") / col("out_weight")).alias("passed_on")
    router = _MessageRouter(
        nodes,
        edges.join(out_weights, "source").select("source", "target", transition_weight),
    )
    current_score = F.sum(when(col("passed_on").isNull(), col("score")))
    incoming_score = F.sum(col("score") * coalesce("passed_on", lit(0.0)))
    agg_exprs = [
        current_score.alias("score"),
        (1 - damping + incoming_score - current_score).alias("residual"),
    ]

    def run_pass(
        state: DataFrame, step_sizes: Sequence[float]
    ) -> tuple[DataFrame, float, float]:
        """Apply the steps and return the new state, its total absolute residual and its maximum relative residual."""
        for step_size in step_sizes:
            state = router.step(
                state.selectExpr("node", f"score + {step_size!r}D * residual AS score"),
                agg_exprs,
            )
        state = router.finish_pass(state)
        error = F.abs("residual")
        total_error, max_rel_error = state.agg(
            F.sum(error), F.max(error / greatest(F.abs("score"), lit(1 - damping)))
        ).first()
        return state, total_error or 0.0, max_rel_error or 0.0

    angles = (
        math.pi * (step + 0.5) / _STEPS_PER_PASS for step in range(_STEPS_PER_PASS)
    )
    unit_steps = [1.0] * _STEPS_PER_PASS
    step_sizes = [1 / (1 - damping * math.cos(angle)) for angle in angles]
    state, total_error, max_rel_error = run_pass(
        router.step(nodes.select("node", lit(1.0).alias("score")), agg_exprs), []
    )
    while max_rel_error > tolerance:
        candidate = run_pass(state, step_sizes)
        if (
            step_sizes is unit_steps
            or candidate[1] <= total_error * damping**_STEPS_PER_PASS
        ):
            state, total_error, max_rel_error = candidate
        else:
            step_sizes = unit_steps
    return state.select(
        "node", (col("score") / state.agg(F.sum("score")).scalar()).alias("score")
    )
