"""Cluster near-duplicate documents using HyperMinHash LSH.

Candidates are generated by banding, filtered by estimated similarity, and verified on full shingle sets.
Documents that share a band form a *bucket*. Buckets can be huge, so their pairs are never materialized:

1. Documents with identical shingle sets are linked directly and reduced to one representative.
2. Each bucket member is compared with the bucket's leader (smallest id), which connects nearly every true cluster.
3. If a bucket still spans several components, they are compared exhaustively in tiles of bounded size.

A tile emits only edges that merge two components, so it always has fewer edges than members.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cache
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    greatest,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from cellmeter.llm.batches import make_arrow_udf, python_values
from cellmeter.llm.expressions import index_range, text_or_empty
from cellmeter.llm.hyperminhash import (
    band_keys,
    estimate_similarity,
    build_sketch,
    registers_per_band,
    shingle_set,
)
from cellmeter.llm.tables import (
    ScratchDir,
    join_groups,
    row_key,
    stored,
    temp_column_name,
    join_document_results,
)
from cellmeter.operators.graph import component_labels
from cellmeter.operators.joins import join_lookup

MISS_PROBABILITY = 1e-5
# Target shingle count for one side of a tile. Each document counts as at least _MIN_DOCUMENT_LOAD.
TILE_LOAD = 400_000
_MIN_DOCUMENT_LOAD = 2_000
# A pair is verified unless its estimate is more than this many standard errors below the threshold.
_STANDARD_ERRORS = 5
_LINKS_PER_BATCH = 10_000
_DOCUMENTS_PER_TASK = 10_000


@dataclass(frozen=True)
class _SimilarityMatcher:
    """Near-duplicate matcher for a Jaccard similarity threshold. Its methods run on executors."""

    threshold: Fraction
    shingle_words: int

    def sketches(self, texts: Iterable[bytes]) -> Iterator[tuple]:
        band_width = registers_per_band(float(self.threshold), MISS_PROBABILITY)
        for shingles in (shingle_set(text, self.shingle_words) for text in texts):
            if len(shingles):
                registers = build_sketch(shingles)
                fingerprint = xxhash.xxh3_128_digest(shingles.tobytes())
                yield len(shingles), fingerprint, registers.tobytes(), band_keys(
                    registers, band_width
                )
            else:
                yield 0, None, None, None

    def shingles(self, texts: Iterable[bytes]) -> Iterator[np.ndarray]:
        return (shingle_set(text, self.shingle_words).view(np.int64) for text in texts)

    def _are_alike(
        self, shingles: np.ndarray, other_sets: list[np.ndarray]
    ) -> np.ndarray:
        sizes = np.array([len(other) for other in other_sets])
        other_shingles = np.concatenate(other_sets)
        is_shared = (
            shingles.take(shingles.searchsorted(other_shingles), mode="clip")
            == other_shingles
        )
        num_shared = np.add.reduceat(
            is_shared, np.cumsum(sizes) - sizes, dtype=np.int64
        )
        return (
            num_shared * self.threshold.denominator
            >= (len(shingles) + sizes - num_shared) * self.threshold.numerator
        )

    def links_in_tile(self, tile: list[dict]) -> Iterator[tuple[int, int]]:
        """Yield edges by comparing each probe with the tile's non-probe rows, skipping those in its own component."""
        components, sizes, is_probe = (
            np.array([row[name] for row in tile])
            for name in ("component", "n_shingles", "is_probe")
        )
        registers = np.frombuffer(
            b"".join(row["registers"] for row in tile), np.uint16
        ).reshape(len(tile), -1)
        get_shingles = cache(
            lambda index: shingle_set(tile[index]["text"], self.shingle_words)
        )
        threshold = float(self.threshold)
        for probe in np.flatnonzero(is_probe):
            others = np.flatnonzero(~is_probe & (components != components[probe]))
            estimates, num_occupied = estimate_similarity(
                registers[probe], sizes[probe], registers[others], sizes[others]
            )
            standard_errors = np.sqrt(
                max(threshold * (1 - threshold), 0.01) / num_occupied
            )
            candidates = others[
                estimates + _STANDARD_ERRORS * standard_errors >= threshold
            ]
            if len(candidates):
                matched = np.unique(
                    components[
                        candidates[
                            self._are_alike(
                                get_shingles(probe), list(map(get_shingles, candidates))
                            )
                        ]
                    ]
                )
                yield from (
                    (int(components[probe]), other) for other in matched.tolist()
                )
                components[np.isin(components, matched)] = components[probe]

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield batches of edges for a partition whose rows are sorted by tile."""
        tiles = itertools.groupby(
            itertools.chain.from_iterable(map(python_values, batches)),
            itemgetter("tile"),
        )
        edges = itertools.chain.from_iterable(
            self.links_in_tile(list(tile)) for _, tile in tiles
        )
        for edge_batch in itertools.batched(edges, _LINKS_PER_BATCH):
            yield pa.record_batch(
                list(np.array(edge_batch, np.int64).T), ["source", "target"]
            )


def _apply_text_udf(
    func: Callable[[Iterable[bytes]], Iterable], return_type: str
) -> Column:
    return make_arrow_udf(lambda: func, return_type)(col("text"))


def _num_partitions_needed(condition: Column) -> Column:
    return ceil(
        F.sum(when(condition, greatest("n_shingles", lit(_MIN_DOCUMENT_LOAD))))
        / TILE_LOAD
    ).cast("int")


def _find_similar_pairs(
    members: DataFrame,
    candidates: DataFrame,
    matcher: _SimilarityMatcher,
    scratch: ScratchDir,
) -> DataFrame:
    """Return edges between components by comparing probes with non-probes in each comparison group (``meeting``).

    Both sides are split into partitions of bounded load. Each pair of partitions is a tile, processed by one task.
    """
    is_probe = col("is_probe")
    group_sizes = members.groupBy("meeting").agg(
        count("*").alias("members"),
        _num_partitions_needed(is_probe).alias("rows"),
        _num_partitions_needed(~is_probe).alias("columns"),
    )
    partition = pmod(
        xxhash64("node"), when(is_probe, col("rows")).otherwise(col("columns"))
    )
    other_partition = explode(
        index_range(when(is_probe, col("columns")).otherwise(col("rows"))).cast(
            "array<long>"
        )
    )
    tile_key = when(is_probe, xxhash64("meeting", partition, "part")).otherwise(
        xxhash64("meeting", "part", partition)
    )
    replicated = join_groups(
        members, scratch.store(group_sizes.dropna()), "meeting"
    ).withColumn("part", other_partition)
    tiles = replicated.select(
        tile_key.alias("tile"), "node", "component", "is_probe"
    ).join(candidates, "node")
    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile")
    return scratch.store(
        sorted_tiles.mapInArrow(matcher.links, "source long, target long")
    )


def _filter_shared_keys(
    df: DataFrame, key: str, value: str, scratch: ScratchDir
) -> DataFrame:
    """Keep rows whose ``key`` has multiple distinct values, adding the key's minimum value as ``first``."""
    key_stats = df.groupBy(key).agg(
        count("*").alias("members"),
        F.min(value).alias("first"),
        F.max(value).alias("last"),
    )
    return join_groups(
        df, scratch.store(key_stats.filter("first < last").drop("last")), key
    ).drop("members")


def _group_by_bucket_leader(buckets: DataFrame) -> DataFrame:
    """Build one comparison group per bucket leader, containing all members of the buckets it leads."""
    is_leader = (col("node") == col("first")).alias("is_probe")
    members = buckets.select(
        col("first").alias("meeting"), "node", "n_shingles", is_leader
    ).distinct()
    return members.withColumn("component", col("node"))


def _prune_unmatchable_members(
    members: DataFrame,
    candidates: DataFrame,
    matcher: _SimilarityMatcher,
    scratch: ScratchDir,
) -> DataFrame:
    """Drop documents from large comparison groups if they cannot match anything outside their own component.

    Shared boilerplate can put many unrelated documents in one bucket. A document's overlap with another
    component is bounded by the number of its own component's shingles that also occur in other components.
    If that bound is too low to reach the threshold, the document is skipped. This check is linear, whereas
    pairwise comparison would be quadratic.
    """
    group_sizes = members.groupBy("meeting").agg(
        count("*").alias("members"), _num_partitions_needed(lit(True)).alias("parts")
    )
    large_groups = scratch.store(group_sizes.filter("parts > 1"))
    if large_groups.isEmpty():
        return members
    large_group_members = join_groups(members, large_groups, "meeting")
    texts = candidates.join(
        large_group_members.select("node", "component").distinct(), "node"
    )
    shingles = texts.select(
        "component",
        explode_outer(_apply_text_udf(matcher.shingles, "array<long>")).alias(
            "shingle"
        ),
    )
    shingles = scratch.store(shingles.distinct())
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("holders"), F.min("component").alias("component")
    )
    exclusive_shingles = shingle_counts.filter("holders = 1").select(
        "component", lit(-1).alias("n")
    )
    count_deltas = exclusive_shingles.union(shingles.select("component", lit(1)))
    shared_counts = scratch.store(
        count_deltas.groupBy("component").agg(F.sum("n").alias("common"))
    )
    is_below_threshold = (
        col("common") * matcher.threshold.denominator
        < col("n_shingles") * matcher.threshold.numerator
    )
    unmatchable = join_lookup(large_group_members, shared_counts, ["component"]).filter(
        is_below_threshold
    )
    return scratch.store(
        members.join(unmatchable, ["meeting", "node", "n_shingles"], "anti")
    )


def _assign_probes(members: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Emit a non-probe row for every member, plus a probe row for those outside their group's largest component."""
    sizes = members.groupBy("meeting", "component").count().groupBy("meeting")
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    assignments = join_groups(
        members,
        scratch.store(sizes.agg(F.sum("count").alias("members"), largest)),
        "meeting",
    )
    assignments = assignments.withColumn(
        "is_probe", explode(array(lit(False), lit(True)))
    )
    return scratch.store(
        assignments.filter("NOT is_probe OR component != largest").drop(
            "members", "largest"
        )
    )


def _find_components(
    texts: DataFrame,
    sketches: DataFrame,
    matcher: _SimilarityMatcher,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ``component`` of each ``node`` that is connected to a node with a smaller id."""
    nodes = sketches.withColumn("node", col("row.doc_id").cast("long")).filter(
        "n_shingles > 0 AND node IS NOT NULL"
    )
    exact_duplicates = _filter_shared_keys(
        nodes.select("fingerprint", "node"), "fingerprint", "node", scratch
    )
    exact_duplicates = scratch.store(exact_duplicates.filter("node != first"))
    representatives = nodes.join(exact_duplicates, ["node", "fingerprint"], "anti")
    bands = representatives.select(
        "node", "n_shingles", explode("bands").alias("bucket")
    )
    buckets = scratch.store(_filter_shared_keys(bands, "bucket", "node", scratch))
    scratch.release_shuffles()

    candidates = nodes.join(
        buckets.select("node").distinct(), "node", "semi"
    ).dropDuplicates(["row"])
    candidates = candidates.join(texts.dropDuplicates(["row"]), "row").select(
        "node", "n_shingles", "registers", "text"
    )
    candidates = scratch.store(candidates)
    scratch.release_shuffles()

    leader_edges = _find_similar_pairs(
        scratch.store(_group_by_bucket_leader(buckets)), candidates, matcher, scratch
    )
    initial_components = component_labels(leader_edges)
    unresolved = (
        buckets.filter("node != first")
        .drop("first")
        .join(initial_components, "node", "left")
    )
    unresolved = unresolved.withColumn("component", coalesce("component", "node"))
    # Merge unresolved buckets with the same minimum component id to avoid comparing a cluster once per band.
    members = _filter_shared_keys(
        unresolved, "bucket", "component", scratch
    ).withColumnRenamed("first", "meeting")
    members = _prune_unmatchable_members(
        scratch.store(members.drop("bucket").distinct()), candidates, matcher, scratch
    )
    remaining_edges = _find_similar_pairs(
        _assign_probes(members, scratch), candidates, matcher, scratch
    )
    return component_labels(
        remaining_edges.union(initial_components).union(
            exact_duplicates.select("node", "first")
        )
    )


def _cluster_documents(
    docs: DataFrame, similarity: float, shingle_words: int
) -> DataFrame:
    """Return one ``row`` key per distinct document, with ``n_shingles``, ``component_id`` and ``kept``."""
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the similarity must be above 0 and at most 1, and a shingle needs a word"
        )
    matcher = _SimilarityMatcher(
        Fraction(similarity).limit_denominator(1_000_000), shingle_words
    )
    texts = docs.select(row_key("text"), text_or_empty().cast("binary").alias("text"))
    sketch = _apply_text_udf(
        matcher.sketches,
        "n_shingles long, fingerprint binary, registers binary, bands array<long>",
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sketches = scratch.store(
            texts.select("row", sketch.alias("sketch")).select("row", "sketch.*")
        )
        scratch.size_like(sketches, _DOCUMENTS_PER_TASK)
        components = _find_components(texts, sketches, matcher, scratch)
        distinct_docs = sketches.select("row", "n_shingles").distinct()
        labeled = distinct_docs.join(
            components, col("row.doc_id") == col("node"), "left"
        )
        component_id = coalesce("component", "row.doc_id").alias("component_id")
        clusters = stored(
            labeled.select(
                "row", "n_shingles", component_id, isnull("component").alias("kept")
            )
        )
        scratch.release_shuffles()
    return clusters


def group_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Cluster documents whose word shingle sets have a Jaccard similarity of at least ``similarity``.

    Adds ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the connected component) and ``kept``
    (whether the document has that id). Every edge is verified on the full sets of 64-bit shingle hashes.
    LSH misses a pair at the threshold with probability about ``MISS_PROBABILITY``, and closer pairs far less often.

    A text with fewer than ``shingle_words`` words forms a single shingle. Null texts and texts without words
    match nothing. Rows with a null id also match nothing, and are kept with a null component. Rows that share
    an id are treated as versions of one document, which is linked to anything that matches any version.
    """
    return join_document_results(
        docs, row_key("text"), _cluster_documents(docs, similarity, shingle_words)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the unmodified rows that ``group_near_duplicates`` keeps, deduplicated by id and text."""
    key_col = temp_column_name()
    duplicate_keys = (
        _cluster_documents(docs, similarity, shingle_words)
        .filter("NOT kept")
        .select(col("row").alias(key_col))
    )
    distinct_docs = docs.withColumn(key_col, row_key("text")).dropDuplicates([key_col])
    return distinct_docs.join(duplicate_keys.hint("merge"), key_col, "anti").drop(
        key_col
    )
