"""Toxicity scoring with multiple-instance learning: a document is toxic if any of its sentences is.

Sentence probabilities come from a logistic model over binary bag-of-words features. The document
probability is their noisy-OR: one minus the probability that every sentence is non-toxic. Training needs
only document-level labels, but yields a sentence-level model that can locate the offending sentences.
"""

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode_outer,
    greatest,
    length,
    ln,
    make_valid_utf8,
    octet_length,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from cellmeter.llm.batches import make_arrow_udf
from cellmeter.llm.expressions import text_or_empty
from cellmeter.llm.fitting import minimize
from cellmeter.llm.tables import ScratchDir, with_struct_fields

_SENTENCE_PATTERN = re.compile(r"[^\s.!?。！？][^\n.!?。！？]*[.!?。！？]*")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_MAX_WORD_LENGTH = 64
# L1 penalty: the log-likelihood gain required per unit of word weight. Drives most weights to zero.
_SPARSITY = 0.25
_LABEL_NOISE = 0.002
_START_BIAS, _LEAST_BIAS = -7.0, -14.0


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower())


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: the logit is ``bias`` plus the ``weights`` of the sentence's distinct words."""

    weights: dict[str, float]
    bias: float

    def judge(
        self, text: str, threshold: float
    ) -> tuple[float, list[tuple[int, int, float]]]:
        """Return the noisy-OR score and the (start, end, probability) of each sentence at or above ``threshold``."""
        doc_clean_nll, toxic_spans = 0.0, []
        for sentence in _SENTENCE_PATTERN.finditer(text):
            log_odds = self.bias + math.fsum(
                self.weights[word]
                for word in self.weights.keys() & _tokenize(sentence[0])
            )
            clean_nll = max(log_odds, 0) + math.log1p(math.exp(-abs(log_odds)))
            doc_clean_nll += clean_nll
            if (probability := -math.expm1(-clean_nll)) >= threshold:
                toxic_spans.append((*sentence.span(), probability))
        return abs(math.expm1(-doc_clean_nll)), toxic_spans


def _stratified_sample(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int,
    max_bytes: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Sample deduplicated labelled texts by hash, giving each class up to half of the document and byte limits.

    ``weight`` corrects for the per-class sampling rates. Sampling runs on ids and sizes and the result is
    broadcast, so joining the labels does not shuffle any text.
    """
    texts = docs.select(
        "doc_id", make_valid_utf8(text_or_empty()).alias("text")
    ).withColumn("draw", xxhash64("text"))
    labelled = texts.select("doc_id", "draw", octet_length("text").alias("size"))
    labelled = labelled.join(
        labels.filter("toxic IN (0, 1)").select("doc_id", "toxic").distinct(), "doc_id"
    )
    deduped = scratch.store(
        labelled.groupBy("toxic", "draw", "size").agg(F.min("doc_id").alias("doc_id"))
    )

    eligible = deduped.filter(col("size") <= max_bytes // 2)
    strata = (eligible.filter(col("toxic") == label) for label in (0, 1))
    clean, toxic = (df.orderBy("draw").limit(max_documents // 2) for df in strata)
    selected = clean.union(toxic).withColumn(
        "bytes", F.sum("size").over(Window.partitionBy("toxic").orderBy("draw"))
    )
    selected = scratch.store(
        selected.filter(col("bytes") <= max_bytes // 2).select(
            "doc_id", "draw", "toxic"
        )
    )

    class_counts, sample_counts = (
        dict(df.groupBy("toxic").count().collect()) for df in (deduped, selected)
    )
    clean_fraction, toxic_fraction = (
        sample_counts.get(label, 1) / class_counts.get(label, 1) for label in (0, 1)
    )
    weight = when(col("toxic") == 1, 1.0).otherwise(toxic_fraction / clean_fraction)
    sample = texts.join(broadcast(selected), ["doc_id", "draw"]).select(
        "draw", "text", "toxic", weight.alias("weight")
    )
    return scratch.store(sample.distinct())


def _select_vocabulary(sample: DataFrame, max_words: int) -> list[str]:
    """Select the words most significantly overrepresented in toxic documents, ranked by log-likelihood ratio."""
    distinct_words_udf = make_arrow_udf(
        lambda: lambda texts: (list(set(_tokenize(text))) for text in texts),
        "array<string>",
    )
    doc_words = sample.select(
        "toxic", explode_outer(distinct_words_udf("text")).alias("word")
    )
    doc_words = doc_words.filter(length("word") <= _MAX_WORD_LENGTH)
    counts = doc_words.groupBy("word").agg(
        count("*").alias("documents"), F.sum("toxic").alias("toxic")
    )
    # Under the null hypothesis, rare words track the toxic fraction of text and common words that of documents.
    toxic_text_fraction = try_divide(
        F.sum(length("text") * col("toxic")), F.sum(length("text"))
    )
    base_rate = sample.agg(greatest(toxic_text_fraction, avg("toxic"))).first()[0]
    if base_rate == 1:
        return []
    rate = col("toxic") / col("documents")
    kl_divergence = rate * ln(rate / base_rate) + zeroifnull(
        (1 - rate) * ln((1 - rate) / (1 - base_rate))
    )
    log_likelihood_ratio = col("documents") * kl_divergence
    top_words = (
        counts.filter(rate > base_rate)
        .orderBy(log_likelihood_ratio.desc(), "word")
        .limit(max_words)
    )
    return [row.word for row in top_words.collect()]


def _fit(sample: DataFrame, vocabulary: list[str]) -> ToxicityModel:
    """Maximise the noisy-OR likelihood. Sentences are collected to the driver as vocabulary indices, not text."""
    word_to_index = {word: index for index, word in enumerate(vocabulary)}

    def encode(texts: Iterable[str]) -> Iterator[tuple[int, list[list[int]]]]:
        for text in texts:
            known_words = (
                word_to_index.keys() & _tokenize(sentence)
                for sentence in _SENTENCE_PATTERN.findall(text)
            )
            encoded = [sorted(map(word_to_index.get, words)) for words in known_words]
            yield encoded.count([]), [indices for indices in encoded if indices]

    bag = make_arrow_udf(lambda: encode, "n_plain int, sentences array<array<int>>")(
        "text"
    )
    bags = (
        with_struct_fields(sample, bag)
        .drop("text")
        .toArrow()
        .sort_by([("draw", "ascending"), ("toxic", "ascending")])
    )
    is_toxic, sample_weight, n_bias_only = (
        bags[name].to_numpy() for name in ("toxic", "weight", "n_plain")
    )
    sentences = bags["sentences"].combine_chunks()
    sentence_to_doc = sentences.value_parent_indices().to_numpy()
    token_to_sentence = sentences.flatten().value_parent_indices().to_numpy()
    token_ids = sentences.flatten().flatten().to_numpy()

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        bias, weights = parameters[0], parameters[1:]
        log_odds = bias + np.bincount(
            token_to_sentence, weights[token_ids], len(sentence_to_doc)
        )
        clean_nll = np.logaddexp(0, log_odds)
        doc_clean_nll = np.bincount(
            sentence_to_doc, clean_nll, len(bags)
        ) + n_bias_only * np.logaddexp(0, bias)
        # Smooth the likelihood of both classes to allow for mislabelled documents.
        p_clean = np.exp(-doc_clean_nll)
        doc_grad = (
            sample_weight
            * p_clean
            / np.where(is_toxic, p_clean - 1 - _LABEL_NOISE, p_clean + _LABEL_NOISE)
        )
        sentence_grad = doc_grad[sentence_to_doc] * np.exp(log_odds - clean_nll)
        word_grad = np.bincount(
            token_ids, sentence_grad[token_to_sentence], len(vocabulary)
        )
        return np.append(
            sentence_grad.sum() + doc_grad @ n_bias_only / (1 + np.exp(-bias)),
            word_grad + _SPARSITY,
        )

    zeros = np.zeros(len(vocabulary))
    bias, *weights = minimize(
        compute_gradient,
        np.append(_START_BIAS, zeros),
        500,
        0.2,
        np.append(_LEAST_BIAS, zeros),
    ).tolist()
    return ToxicityModel(
        {
            word: weight
            for word, weight in zip(vocabulary, weights, strict=True)
            if weight > 0
        },
        bias,
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 64 << 20,
    max_words: int = 1_000,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    The training sample is deduplicated by text and capped at ``max_documents`` and ``max_bytes``. The
    vocabulary is capped at ``max_words``. With no toxic examples, the model scores every document 0.
    """
    with ScratchDir(docs.sparkSession) as scratch:
        sample = _stratified_sample(docs, labels, max_documents, max_bytes, scratch)
        if sample.filter("toxic = 1").isEmpty():
            return ToxicityModel({}, -math.inf)
        return _fit(sample, _select_vocabulary(sample, max_words))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 at or above ``threshold``) and the ``offending`` sentences.

    ``offending`` lists the sentences that individually reach the threshold, each with its ``score`` and its
    ``start`` and exclusive ``end`` offsets in code points. Scoring uses only the text and never truncates
    it. Null and empty texts have no sentences and score 0. Duplicate rows get the same score.
    """
    return_schema = (
        "score double, offending array<struct<start: int, end: int, score: double>>"
    )
    score_udf = make_arrow_udf(
        lambda: lambda texts: (model.judge(text, threshold) for text in texts),
        return_schema,
    )
    scored = with_struct_fields(docs, score_udf(make_valid_utf8(text_or_empty())))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))
