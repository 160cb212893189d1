"""Benchmark contamination detection with a prefix-filtered set similarity join, using only built-in functions.

Each window of a benchmark item is a set of shingles at known offsets. A document span that contains enough
of them must contain one of the window's rarest shingles, its *prefix*. Only prefixes are joined to the
corpus, so a phrase that is common in both yields no candidates. The corpus itself is never shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode_outer,
    regexp_count,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)

from cellmeter.llm.expressions import (
    ascii_lower,
    count_covered_positions,
    index_range,
    extract_matches,
    span,
    text_or_empty,
)
from cellmeter.llm.tables import ScratchDir, row_key, stored, join_document_results
from cellmeter.operators.joins import join_lookup

SHINGLE_WORDS = 5
SHINGLES_PER_BROADCAST = 4_000_000

# A word is a run of ASCII alphanumeric or non-ASCII characters.
_WORD_PATTERN = r"[\p{Alnum}\P{ASCII}]+"


def _tokenize() -> Column:
    return extract_matches(ascii_lower(text_or_empty()), _WORD_PATTERN).alias("words")


def _build_benchmark_windows(
    benchmark: DataFrame, window_words: int, containment: float
) -> DataFrame:
    """Return the distinct sliding windows with their item IDs, shingle width and the shingle count needed to match."""
    items = benchmark.select("item_id", _tokenize()).filter(size("words") > 0)
    starts = items.withColumn(
        "start",
        explode(index_range(greatest(size("words") - window_words + 1, lit(1)))),
    )
    windows = starts.groupBy(
        F.slice("words", col("start") + 1, window_words).alias("window")
    )
    width = least(size("window"), lit(SHINGLE_WORDS))
    n_shingles = size("window") - width + 1
    return windows.agg(sort_array(collect_set("item_id")).alias("items")).withColumns(
        {
            "width": width,
            "n_shingles": n_shingles,
            "needed": ceil(F.round(n_shingles * containment, 9)),
        }
    )


def _shingle_hash(words_col: str, start: str, width: int) -> Column:
    """Hash ``width`` words beginning at ``start``, or fewer if the array ends first."""
    return xxhash64(*(get(words_col, col(start) + offset) for offset in range(width)))


def _build_postings(
    docs: DataFrame, shingles: DataFrame, window_words: int
) -> DataFrame:
    """Return every occurrence of a benchmark shingle in the documents, with its position and context words.

    Benchmark hashes are broadcast in bounded-size blocks, and each block costs one scan of the corpus.
    """
    widths, n_distinct_shingles = shingles.agg(
        collect_set("width"), count_distinct("shingle")
    ).first()
    tokenized = docs.select(row_key("text"), _tokenize())
    positions = tokenized.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    hashes = [
        when(
            col("position") + width <= size("words"),
            _shingle_hash("words", "position", width),
        )
        for width in widths or [SHINGLE_WORDS]
    ]
    doc_shingles = positions.withColumn(
        "shingle", hashes[0] if len(hashes) == 1 else explode(array(*hashes))
    )

    margin = max(window_words - SHINGLE_WORDS, 0)
    context_start = greatest(col("position") - margin, lit(0))
    context_cols = [
        context_start.alias("context_start"),
        F.slice("words", context_start + 1, margin + window_words).alias("context"),
    ]
    n_blocks = max(math.ceil(n_distinct_shingles / SHINGLES_PER_BROADCAST), 1)

    def build_block_postings(block: int) -> DataFrame:
        block_shingles = (
            shingles.select("shingle")
            .filter(pmod("shingle", lit(n_blocks)) == block)
            .distinct()
        )
        matches = doc_shingles.join(broadcast(block_shingles), "shingle", "semi")
        return matches.select(
            "shingle", "row", "position", size("words").alias("n_words"), *context_cols
        )

    return reduce(DataFrame.union, map(build_block_postings, range(n_blocks)))


def _select_prefix_shingles(shingles: DataFrame, postings: DataFrame) -> DataFrame:
    """Select each window's rarest shingles by corpus frequency: one more than the number of mismatches allowed."""
    frequencies = postings.groupBy("shingle").agg(count("*").alias("frequency"))
    by_frequency = Window.partitionBy("window").orderBy(
        asc_nulls_first("frequency"), "offset"
    )
    ranked = join_lookup(shingles, frequencies, ["shingle"]).withColumn(
        "rank", row_number().over(by_frequency)
    )
    in_prefix = col("rank") <= col("n_shingles") - col("needed") + 1
    return ranked.filter(in_prefix & col("frequency").isNotNull()).drop(
        "rank", "frequency"
    )


def _find_verified_matches(postings: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the candidates that pass the length and position filters and then word-level verification."""
    start = col("position") - col("offset")
    length = size("window")
    is_long_enough = col("n_words") >= length
    in_bounds = start.between(0, col("n_words") - length)

    def is_shingle_match(offset: Column) -> Column:
        doc_shingle = F.slice(
            "context", start - col("context_start") + offset + 1, "width"
        )
        return doc_shingle == F.slice("window", offset + 1, "width")

    meets_containment = size(
        F.filter(index_range(col("n_shingles")), is_shingle_match)
    ) >= col("needed")
    verified = join_lookup(postings, prefixes, ["shingle"], "inner").filter(
        when(is_long_enough & in_bounds, meets_containment)
    )
    return verified.select("row", span(start, start + length).alias("span"), "items")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    containment: float = 1.0,
    min_percent: float = 5,
) -> DataFrame:
    """Measure each document's overlap with the items (``item_id``, ``text``) of a benchmark.

    Matching ignores ASCII case and punctuation. A window is ``window_words`` consecutive words of an item,
    or the whole item if it is shorter. It matches a document span of the same length that has at least a
    ``containment`` fraction of its shingles at the same offsets; the default requires an exact match.

    Adds ``n_words``, ``n_hit`` (words covered by any match), ``item_ids`` (sorted IDs of the matched items)
    and ``contaminated`` (there is a match, and at least ``min_percent`` of the words are covered). Null and
    empty texts have no words, in both documents and items. Items with a null ID count towards ``n_hit`` but
    are omitted from ``item_ids``. Duplicate items count once, and duplicate documents each get the same result.
    """
    if window_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "a window needs a word, and containment must be above 0 and at most 1"
        )
    with ScratchDir(docs.sparkSession) as scratch:
        windows = _build_benchmark_windows(benchmark, window_words, containment)
        offsets = windows.withColumn("offset", explode(index_range(col("n_shingles"))))
        shingles = scratch.store(
            offsets.withColumn(
                "shingle", _shingle_hash("window", "offset", SHINGLE_WORDS)
            )
        )
        postings = scratch.store(_build_postings(docs, shingles, window_words))
        matches_by_doc = _find_verified_matches(
            postings, _select_prefix_shingles(shingles, postings)
        ).groupBy("row")
        n_hit = count_covered_positions(sort_array(collect_set("span")))
        item_ids = sort_array(array_distinct(flatten(collect_set("items"))))
        hits = stored(
            matches_by_doc.agg(n_hit.alias("n_hit"), item_ids.alias("item_ids"))
        )

    docs_with_counts = docs.withColumn(
        "n_words", regexp_count(text_or_empty(), lit(_WORD_PATTERN)).cast("long")
    )
    return join_document_results(docs_with_counts, row_key("text"), hits).withColumns(
        {
            "n_hit": zeroifnull("n_hit"),
            "item_ids": coalesce("item_ids", array()),
            "contaminated": coalesce(
                100 * col("n_hit") >= min_percent * col("n_words"), lit(False)
            ),
        }
    )
