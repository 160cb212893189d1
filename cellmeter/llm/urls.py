"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    greatest,
    length,
    lit,
    log1p,
    log2,
    regexp_count,
    regexp_extract,
    replace,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from cellmeter.llm.expressions import ascii_lower, let
from cellmeter.llm.tables import stored, temp_column_name

MAX_SUFFIXES = 100_000
# Pseudo-count that smooths a suffix's block rate towards the overall rate. Also the minimum URL count per suffix.
_PRIOR_URLS = 20
_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"


class Rule(NamedTuple):
    """An allow or block ``verdict`` for a host and its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text between the first ``://`` and the path, query or fragment. Empty if absent."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query and fragment. Empty if absent."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, 2)


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict``. Block rules win ties."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule must allow or block")

    def match_rule(rule: Rule) -> Column:
        host_matches = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        return when(
            host_matches & col("path").startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != "block")
    )
    best_match = coalesce(
        *map(match_rule, sorted_rules), lit(None).cast("array<string>")
    )
    parsed = pages.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _entropy(text: Column) -> Column:
    """Compute the character-level Shannon entropy of a string, in bits."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - length(replace(text, char)) / length(text)
        return acc - let(probability, lambda p: p * log2(p))

    return aggregate(
        array_remove(array_distinct(split(text, "")), ""), lit(0.0), add_entropy_term
    )


def lexical_features(url: Column) -> Column:
    """Build a URL's feature array: lengths, digit ratios, entropies, depths, parameter and special character counts."""

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_features(parts: Column) -> Column:
        full_url, host, path, query = (parts[index] for index in range(4))
        lengths = map(length, (full_url, host, path, query))
        digit_ratios = (
            count_matches(text, "[0-9]") / greatest(length(text), lit(1))
            for text in (full_url, host, path)
        )
        depths = count_matches(host, "[^.]+"), count_matches(path, "[^/]+")
        param_counts = count_matches(query, "[^?&]+"), count_matches(query, "[?&]utm_")
        special_counts = count_matches(host, "[-@:]"), count_matches(
            full_url, "%[0-9A-Fa-f]{2}"
        )
        return array(
            *lengths,
            *digit_ratios,
            *map(_entropy, (full_url, host, path)),
            *depths,
            *param_counts,
            *special_counts,
        )

    url = coalesce(url, lit(""))
    return let(
        array(
            url,
            extract_host(url),
            extract_path(url),
            regexp_extract(url, _URL_PARTS_PATTERN, 3),
        ),
        build_features,
    )


def _suffix_hashes(url: Column) -> list[Column]:
    """Hash the top-level domain, the last two host labels and the path's file extension."""
    suffixes = (
        substring_index(extract_host(url), ".", -1),
        substring_index(extract_host(url), ".", -2),
        regexp_extract(extract_path(url), r"\.\w{1,8}\z", 0),
    )
    return [
        xxhash64(lit(suffix_type), suffix)
        for suffix_type, suffix in enumerate(suffixes)
    ]


def _with_features(
    df: DataFrame, suffix_stats: DataFrame, block_rate: float, output_col: str
) -> DataFrame:
    """Add the feature vector for ``url``. Unknown suffixes default to a zero count and the overall block rate."""
    lookup_cols = [temp_column_name() for _ in _suffix_hashes(col("url"))]
    for column, suffix_hash in zip(
        lookup_cols, _suffix_hashes(col("url")), strict=True
    ):
        lookup = broadcast(suffix_stats.select(struct("*").alias(column)))
        df = df.join(lookup, suffix_hash == col(column)["suffix"], "left")
    statistics = (
        coalesce(col(column)["statistics"], lit([0.0, block_rate]))
        for column in lookup_cols
    )
    return df.withColumn(
        output_col, array_to_vector(concat(lexical_features(col("url")), *statistics))
    ).drop(*lookup_cols)


@dataclass(frozen=True)
class UrlModel:
    """A GBT classifier (None if the training data had one class) and statistics for up to ``MAX_SUFFIXES`` suffixes."""

    trees: GBTClassificationModel | None
    suffixes: DataFrame
    block_rate: float

    def score(self, pages: DataFrame) -> DataFrame:
        """Add ``block_probability`` for each ``url``, falling back to the training block rate if there are no trees."""
        if self.trees is None:
            return pages.withColumn("block_probability", lit(self.block_rate))
        features_col = self.trees.getFeaturesCol()
        probability_col = self.trees.getProbabilityCol()
        scored = self.trees.transform(
            _with_features(pages, self.suffixes, self.block_rate, features_col)
        )
        return scored.withColumn(
            "block_probability", vector_to_array(probability_col)[1]
        ).drop(features_col, probability_col)


def train_url_model(
    labelled: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 16,
    max_depth: int = 4,
) -> UrlModel:
    """Train on rows with a ``url`` and a boolean ``blocked`` label, ignoring unlabelled rows.

    Suffix statistics cover all distinct labelled URLs. The trees are fitted on a hash-based sample of at
    most ``max_examples`` of them.
    """
    examples = stored(
        labelled.select("url", col("blocked").cast("double").alias("label"))
        .dropna()
        .distinct()
    )
    block_rate = examples.agg(avg("label")).first()[0] or 0.0
    by_suffix = examples.withColumn(
        "suffix", explode(array(*_suffix_hashes(col("url"))))
    ).groupBy("suffix")
    counts = by_suffix.agg(count("*").alias("urls"), F.sum("label").alias("blocked"))
    top_suffixes = (
        counts.filter(col("urls") >= _PRIOR_URLS)
        .orderBy(desc("urls"), "suffix")
        .limit(MAX_SUFFIXES)
    )
    smoothed_rate = (col("blocked") + _PRIOR_URLS * block_rate) / (
        col("urls") + _PRIOR_URLS
    )
    suffix_stats = stored(
        top_suffixes.select(
            "suffix", array(log1p("urls"), smoothed_rate).alias("statistics")
        )
    )
    if block_rate in (0, 1):
        return UrlModel(None, suffix_stats, block_rate)

    features_col = temp_column_name()
    sample = examples.orderBy(xxhash64("url"), "label").limit(max_examples)
    classifier = GBTClassifier(
        maxIter=n_trees, maxDepth=max_depth, stepSize=0.3, minInstancesPerNode=5, seed=0
    )
    classifier.setFeaturesCol(features_col).setProbabilityCol(
        temp_column_name()
    ).setPredictionCol("").setRawPredictionCol("")
    trees = classifier.fit(
        stored(
            _with_features(sample, suffix_stats, block_rate, features_col).drop("url")
        )
    )
    return UrlModel(trees, suffix_stats, block_rate)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    model: UrlModel | None = None,
    block_threshold: float = 0.8,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` for each ``url``.

    The longest matching rule sets the verdict. Unmatched URLs are blocked if their probability is at least
    ``block_threshold``. The default is high because rules label only part of the web and uncertain pages
    should be kept. If no model is given, one is trained on the rule-labelled URLs; if there are none, all
    URLs are allowed.

    A null URL is treated as empty and scored by the model. Duplicate rows get the same verdict.
    """
    labelled = apply_rules(pages, rules)
    model = model or train_url_model(
        labelled.select("url", (col("verdict") == "block").alias("blocked"))
    )
    predicted_verdict = when(
        col("block_probability") >= block_threshold, "block"
    ).otherwise("allow")
    return model.score(labelled).withColumn(
        "verdict", coalesce("verdict", predicted_verdict)
    )
