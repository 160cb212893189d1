"""Exact substring deduplication: removes every repeated passage in a corpus using distributed suffix arrays.

A *window* is a substring of the minimum repeat length. Its *anchor* (minimizer) is the minimum hash of
its shorter substrings, so identical windows share an anchor, and adjacent windows usually do. Each text is
split into overlapping *chunks* (``pieces``), one per run of windows with the same anchor. Partitioning chunks
by anchor puts all copies of a window in one suffix array. Anchors only partition; matching compares bytes.

Full texts and chunks are both *segments* (``stretches``): rows of ``bytes`` and an ``origin`` (document, offset).
Lengths and offsets are in *symbols* of ``unit`` bytes each: either raw text bytes or 64-bit word hashes.
"""

import itertools
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type

from cellmeter.llm.batches import make_arrow_udf, batch_by_size, python_values
from cellmeter.llm.expressions import count_covered_positions, let, span, text_or_empty
from cellmeter.llm.suffix_array import sort_suffixes
from cellmeter.llm.tables import (
    ScratchDir,
    join_groups,
    row_key,
    stored,
    join_document_results,
)

MAX_PIECES_PER_ANCHOR = 200
_BLOCK_SYMBOLS = 96 << 10
_WORD_HASH_BYTES = 8
_ODD_MULTIPLIERS = np.random.default_rng(0).integers(
    1 << 64, size=64, dtype=np.uint64
) | np.uint64(1)

_Encoder = Callable[[bytes], bytes]


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yields the shifts that combine single elements pairwise into ranges of ``width``."""
    current_width = 1
    while current_width < width:
        yield (shift := min(current_width, width - current_width))
        current_width += shift


def _substring_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    hashes = (symbols + np.uint64(1)) * _ODD_MULTIPLIERS[-1]
    for shift, multiplier in zip(
        _doubling_shifts(width), _ODD_MULTIPLIERS, strict=False
    ):
        hashes = hashes[:-shift] * multiplier + hashes[shift:]
    return hashes.view(np.int64)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    for shift in _doubling_shifts(width):
        values = np.minimum(values[:-shift], values[shift:])
    return values


def _concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenates ranges, where range i has ``counts[i]`` values starting at ``starts[i]``, ``step`` apart."""
    return np.repeat(
        starts - step * (np.cumsum(counts) - counts), counts
    ) + step * np.arange(counts.sum())


class _SegmentBlock:
    """Concatenated segments, or slices of them starting at symbol ``skip``. Each contains at least one window."""

    def __init__(self, stretches: list[dict], window: int, unit: int):
        self._stretches = stretches
        self._window = window
        lengths = np.array([len(segment["bytes"]) // unit for segment in stretches])
        self.bytes = b"".join(segment["bytes"] for segment in stretches)
        self.offsets = np.cumsum(lengths) - lengths
        self.n_windows = lengths - window + 1

    def runs(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Returns the start and length of each run of windows with the same value. Runs never cross segments."""
        is_run_start = np.concatenate([[True], values[1:] != values[:-1]])
        is_run_start[self.offsets] = True
        starts = np.flatnonzero(is_run_start)
        limits = (self.offsets + self.n_windows)[
            self.offsets.searchsorted(starts, "right") - 1
        ]
        counts = np.minimum(np.append(starts[1:], len(values)), limits) - starts
        return starts[counts > 0], counts[counts > 0]

    def locate(
        self, run_starts: np.ndarray, counts: np.ndarray, origin_type: pa.DataType
    ) -> dict[str, pa.Array]:
        """Maps runs of windows to their segment's ``origin`` and their ``start`` and ``end`` within that segment."""
        segment_indices = self.offsets.searchsorted(run_starts, "right") - 1
        starts = (
            run_starts
            + (
                np.array([segment.get("skip", 0) for segment in self._stretches])
                - self.offsets
            )[segment_indices]
        )
        return {
            "origin": pa.array(
                [segment["origin"] for segment in self._stretches], origin_type
            ).take(segment_indices),
            "start": pa.array(starts, pa.int32()),
            "end": pa.array(starts + counts + self._window - 1, pa.int32()),
        }


def _split_segments(
    stretches: Iterable[dict],
    origin_type: pa.DataType,
    window: int,
    slack: int,
    unit: int,
    encode: _Encoder | None,
) -> Iterator[dict]:
    """Yields the chunk boundaries of each segment, using anchors that are ``slack`` symbols shorter than a window.

    Every chunk is shorter than two windows. ``recurs`` flags an anchor that occurs more than once in the
    same block, such as in a periodic chunk that repeats itself.
    """
    if encode:
        stretches = (
            segment | {"bytes": encode(segment["bytes"])} for segment in stretches
        )
    part_bytes = (_BLOCK_SYMBOLS + window - 1) * unit
    parts = (
        {
            "origin": segment["origin"],
            "skip": skip,
            "bytes": segment["bytes"][skip * unit : skip * unit + part_bytes],
        }
        for segment in stretches
        for skip in range(0, len(segment["bytes"]) // unit - window + 1, _BLOCK_SYMBOLS)
    )
    for batch in batch_by_size(
        parts, _BLOCK_SYMBOLS * unit, lambda part: len(part["bytes"])
    ):
        block = _SegmentBlock(batch, window, unit)
        hashes = _substring_hashes(
            np.frombuffer(block.bytes, f"<u{unit}"), window - slack
        )
        min_hashes = _sliding_minimum(hashes, slack + 1)
        run_starts, run_counts = block.runs(min_hashes)
        n_chunks = -(-run_counts // window)
        starts = _concat_ranges(run_starts, n_chunks, window)
        counts = np.minimum(
            np.repeat(run_starts + run_counts, n_chunks) - starts, window
        )

        anchors = min_hashes[starts]
        candidate_hashes = np.sort(hashes[hashes <= anchors.max()])
        recurs = (
            candidate_hashes.searchsorted(anchors, "right")
            - candidate_hashes.searchsorted(anchors)
            > 1
        )
        yield block.locate(starts, counts, origin_type) | {
            "anchor": anchors,
            "recurs": recurs,
        }


def _find_repeated_runs(
    pieces: Iterable[dict], origin_type: pa.DataType, window: int, unit: int
) -> Iterator[dict]:
    """Yields the runs of windows that match an adjacent suffix array entry. ``pieces`` must be sorted by anchor.

    Identical chunks are emitted directly as repeats, then deduplicated before building the suffix array.
    """
    groups = (
        list(group) for _, group in itertools.groupby(pieces, itemgetter("anchor"))
    )
    for batch in batch_by_size(
        groups,
        _BLOCK_SYMBOLS * unit,
        lambda group: sum(len(chunk["bytes"]) for chunk in group),
    ):
        chunks = [chunk for group in batch for chunk in group]
        occurrences = Counter(chunk["bytes"] for chunk in chunks)
        if duplicates := [chunk for chunk in chunks if occurrences[chunk["bytes"]] > 1]:
            duplicate_block = _SegmentBlock(duplicates, window, unit)
            yield duplicate_block.locate(
                duplicate_block.offsets, duplicate_block.n_windows, origin_type
            )

        block = _SegmentBlock(
            list({chunk["bytes"]: chunk for chunk in chunks}.values()), window, unit
        )
        suffixes, lcp = sort_suffixes(
            block.bytes,
            _concat_ranges(block.offsets, block.n_windows) * unit,
            window * unit,
        )
        equals_next = lcp == window * unit
        is_repeated = np.zeros(len(block.bytes) // unit, bool)
        is_repeated[suffixes[:-1][equals_next] // unit] = is_repeated[
            suffixes[1:][equals_next] // unit
        ] = True
        starts, counts = block.runs(is_repeated)
        yield block.locate(
            starts[is_repeated[starts]], counts[is_repeated[starts]], origin_type
        )


def _map_segments(
    stretches: DataFrame, function: Callable[..., Iterator[dict]], *extra_columns: str
) -> DataFrame:
    """Streams each partition's segments through ``_split_segments`` or ``_find_repeated_runs``."""
    origin_type = stretches.schema["origin"].dataType

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = itertools.chain.from_iterable(map(python_values, batches))
        return map(
            pa.record_batch, function(rows, to_arrow_type(origin_type.toNullable()))
        )

    columns = [
        f"origin {origin_type.simpleString()}",
        "start int",
        "end int",
        *extra_columns,
    ]
    return stretches.mapInArrow(process_partition, ", ".join(columns))


def _origin_struct(doc_key: Column, offset: Column) -> Column:
    return struct(doc_key.alias("row"), offset.alias("offset")).alias("origin")


def _find_candidate_chunks(
    stretches: DataFrame,
    window: int,
    slack: int,
    unit: int,
    encode: _Encoder | None,
    scratch: ScratchDir,
) -> DataFrame:
    """Returns the chunks whose ``anchor`` occurs more than once, since only they can contain a repeat.

    ``members`` is the number of chunks with that anchor. ``encode`` converts plain-text segments to symbols.
    Segments are shuffled before encoding because the text is smaller.
    """
    split_fn = partial(
        _split_segments, window=window, slack=slack, unit=unit, encode=encode
    )
    bounds = scratch.store(
        _map_segments(
            stretches.select("origin", "bytes"),
            split_fn,
            "anchor long",
            "recurs boolean",
        )
    )
    anchors = bounds.groupBy("anchor").agg(
        count("*").alias("members"), bool_or("recurs").alias("recurs")
    )
    repeated_anchors = scratch.store(
        anchors.where("members > 1 OR recurs").drop("recurs")
    )
    candidates = join_groups(bounds, repeated_anchors, "anchor").groupBy("origin")
    candidates = candidates.agg(
        sort_array(collect_set(struct("start", "end", "anchor", "members"))).alias(
            "places"
        )
    )

    matched = stretches.select("origin", "bytes").join(candidates, "origin")
    if encode:
        matched = matched.withColumn(
            "bytes",
            make_arrow_udf(lambda: partial(map, encode), "binary")(col("bytes")),
        )
    chunks = matched.select("origin", "bytes", inline("places"))
    origin = _origin_struct(col("origin.row"), col("origin.offset") + col("start"))
    content = substring(
        "bytes", col("start") * unit + 1, (col("end") - col("start")) * unit
    ).alias("bytes")
    return scratch.store(chunks.select(origin, content, "anchor", "members"))


def _find_repeated_ranges(
    texts: DataFrame,
    window: int,
    unit: int,
    encode: _Encoder | None,
    scratch: ScratchDir,
) -> DataFrame:
    """Returns rows of ``origin``, ``start`` and ``end`` that together cover exactly the repeated windows.

    An anchor with too many chunks for one suffix array is a hot key, caused by a passage that many documents
    share. Its identical chunks are emitted directly as repeats and deduplicated. The remaining chunks are
    split again with longer anchors, up to the window length, to separate the passage's different contexts.
    """
    segments, search_inputs, ranges = texts, [], []
    digest = sha2("bytes", 256).alias("digest")
    length = (F.length("bytes") / unit).cast("int")
    for slack in sorted(
        {window * 2 // 3, window // 12, window // 100, 0}, reverse=True
    ):
        chunks = _find_candidate_chunks(
            segments,
            window,
            slack,
            unit,
            encode if segments is texts else None,
            scratch,
        )
        scratch.release_shuffles()
        search_inputs.append(chunks.where(col("members") <= MAX_PIECES_PER_ANCHOR))
        hot_chunks = chunks.where(col("members") > MAX_PIECES_PER_ANCHOR)
        if hot_chunks.isEmpty():
            break
        by_content = hot_chunks.groupBy("anchor", "bytes")
        segments = scratch.store(
            by_content.agg(F.min("origin").alias("origin"), count("*").alias("members"))
        )
        chunk_ranges = hot_chunks.select(
            digest, "origin", lit(0).alias("start"), length.alias("end")
        )
        duplicates = join_groups(
            chunk_ranges,
            segments.where("members > 1").select(digest, "members"),
            "digest",
        )
        ranges.append(scratch.store(duplicates.select("origin", "start", "end")))
    else:
        search_inputs.append(segments)

    partitioned = (
        reduce(DataFrame.unionByName, search_inputs)
        .drop("members")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return reduce(
        DataFrame.unionByName,
        ranges,
        _map_segments(
            partitioned, partial(_find_repeated_runs, window=window, unit=unit)
        ),
    )


def _merge_spans(starts: Column, ends: Column) -> Column:
    """Merges overlapping or adjacent spans, given independently sorted ``starts`` and ``ends``."""
    merged_starts = F.filter(
        starts, lambda start, index: (index == 0) | (start > get(ends, index - 1))
    )
    merged_ends = F.filter(
        ends,
        lambda end, index: (index == size(ends) - 1) | (end < get(starts, index + 1)),
    )
    return zip_with(merged_starts, merged_ends, span)


def _find_repeated_spans(
    docs: DataFrame, window: int, unit: int = 1, encode: _Encoder | None = None
) -> DataFrame:
    """Returns the maximal ``spans`` of symbols covered by repeated windows, for each document ``row`` with repeats."""
    with ScratchDir(docs.sparkSession) as scratch:
        texts = docs.select(
            _origin_struct(row_key("text"), lit(0)),
            text_or_empty().cast("binary").alias("bytes"),
        )
        ranges = _find_repeated_ranges(texts, window, unit, encode, scratch).select(
            "origin.*", "start", "end"
        )
        distinct_spans = collect_set(
            span(col("offset") + col("start"), col("offset") + col("end"))
        )
        starts = sort_array(distinct_spans["start"])
        ends = sort_array(distinct_spans["end"])
        merged = let(
            starts,
            lambda all_starts: let(
                ends, lambda all_ends: _merge_spans(all_starts, all_ends)
            ),
        )
        repeated_spans = stored(ranges.groupBy("row").agg(merged.alias("spans")))
        scratch.release_shuffles()
    return repeated_spans


def _word_hashes(text: bytes) -> bytes:
    return b"".join(map(xxhash.xxh3_64_digest, text.split()))


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], F.length(content))
    gaps = zip_with(
        starts,
        ends,
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(gaps, "").cast("binary")


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, report_words: int | None = None
) -> DataFrame:
    """Removes every substring of at least ``min_bytes`` that occurs more than once, within or across documents.

    All occurrences are removed, including the first. Matches may overlap but never cross document boundaries.
    Adds ``removed_spans`` (maximal runs, as byte offsets with exclusive end), ``n_removed``, ``kept_bytes`` and
    ``kept_text``, in which partially removed characters are replaced with U+FFFD.

    A passage of many short words can be shorter than ``min_bytes``. If ``report_words`` is set, a second pass adds
    ``n_repeated_words``: the number of input words in repeated sequences of at least that many words, whether or not
    they were removed. Words are split on ASCII whitespace and compared case-sensitively by 64-bit hash.

    Null text is treated as empty. Duplicate rows count as repeats of each other. Texts are never truncated.
    """
    if min_bytes < 1:
        raise ValueError("a repeat needs at least one byte")
    if report_words is not None and report_words < 1:
        raise ValueError("a reported repeat needs at least one word")
    content = text_or_empty().cast("binary")
    results = _find_repeated_spans(docs, min_bytes).withColumnRenamed(
        "spans", "removed_spans"
    )
    spans = coalesce("removed_spans", array())
    output_columns = {
        "removed_spans": spans,
        "n_removed": count_covered_positions(spans),
        "kept_bytes": let(content, lambda text_bytes: _remove_spans(text_bytes, spans)),
    }
    if report_words is not None:
        word_spans = _find_repeated_spans(
            docs, report_words, _WORD_HASH_BYTES, _word_hashes
        )
        counts = word_spans.select(
            "row", count_covered_positions(col("spans")).alias("n_repeated_words")
        )
        results = results.join(counts, "row", "full")
        output_columns["n_repeated_words"] = coalesce("n_repeated_words", lit(0))

    deduplicated = join_document_results(docs, row_key("text"), results).withColumns(
        output_columns
    )
    return deduplicated.withColumn(
        "kept_text", make_valid_utf8(col("kept_bytes").cast("string"))
    )
