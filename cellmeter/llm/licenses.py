"""Detect license notices with a paragraph classifier and verify each against its family's templates.

The classifier is a multinomial logistic regression on sparse word unigrams and bigrams. It has one class
per license family, one for ordinary text and one for notices of unknown licenses.
"""

import itertools
import random
import re
import string
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    get,
    length,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from cellmeter.llm.batches import make_arrow_udf
from cellmeter.llm.expressions import text_or_empty
from cellmeter.llm.fitting import minimize
from cellmeter.llm.license_texts import (
    LICENSE_FAMILIES,
    HARD_NEGATIVES,
    OTHER_LICENSE_NAMES,
    VERSION_SUFFIXES,
    NOTICE_FORMATS,
    LicenseFamily,
)

ORDINARY, UNKNOWN = "ordinary", "unknown"
MIN_TEMPLATE_MATCH = 0.8

# A paragraph ends at a blank line or a line that ends a sentence; other line breaks are treated as soft wraps.
_PARAGRAPH_BREAK_PATTERN = r"(?<=[.!?])[ \t\r]*\n|\n[ \t\r]*\n"
_NOTICE_CANDIDATE_PATTERN = r"(?i)licen[sc]|lizenz|copyright|rights|permi[st]|domain|commons|\bcc|gpl|mpl-|bsd|apache|r[eé]serv|vorbehalt"
_MAX_EXAMPLE_LENGTH = 2_000
_EXAMPLES_PER_CLASS = 160
_REGULARIZATION = 2e-5
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def _tokenize(paragraph: str) -> list[bytes]:
    return (
        paragraph.encode()
        .lower()
        .replace(b"licence", b"license")
        .translate(_PUNCTUATION_TO_SPACE)
        .split()
    )


def _ngrams(paragraph: str) -> Iterator[bytes | tuple[bytes, bytes]]:
    words = _tokenize(paragraph)
    return itertools.chain(words, itertools.pairwise(words))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class _SparseFeatureMatrix:
    """Paragraphs encoded as n-gram feature indices. Index 0 is the bias term, present in every row."""

    def __init__(self, paragraphs: Sequence[str], vocabulary: Mapping):
        rows = [
            [0, *sorted(map(vocabulary.get, vocabulary.keys() & _ngrams(text)))]
            for text in paragraphs
        ]
        self.lengths = np.array([len(row) for row in rows])
        self.features = np.fromiter(itertools.chain.from_iterable(rows), int)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            weights[self.features], np.cumsum(self.lengths) - self.lengths
        )


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights by n-gram and class, and the n-grams of each family's templates."""

    classes: list[str]
    vocabulary: dict
    weights: np.ndarray
    templates: dict[str, list[set]]

    def _template_match(self, family: str, paragraph: str) -> float:
        """Return the fraction of template n-grams found in the paragraph for the family's best-matching template."""
        ngrams = set(_ngrams(paragraph))
        return max(
            (
                len(template & ngrams) / len(template)
                for template in self.templates.get(family, ())
            ),
            default=0.0,
        )

    def notices(
        self, text: str, min_probability: float
    ) -> Iterator[tuple[int, str, float, float]]:
        """Yield (index, family, probability, template match) for each paragraph with notice probability above 0.5."""
        paragraphs = re.split(_PARAGRAPH_BREAK_PATTERN, text)
        probabilities = _softmax(
            _SparseFeatureMatrix(paragraphs, self.vocabulary).times(self.weights)
        )
        for index in np.flatnonzero(probabilities[:, 0] < 0.5).tolist():
            best_class = 1 + probabilities[index, 1:].argmax()
            probability = probabilities[index, best_class]
            match_score = self._template_match(
                self.classes[best_class], paragraphs[index]
            )
            is_confirmed = (
                probability >= min_probability and match_score >= MIN_TEMPLATE_MATCH
            )
            yield index, self.classes[best_class] if is_confirmed else UNKNOWN, float(
                probability
            ), match_score


def _generate_training_examples(
    families: Mapping[str, LicenseFamily], background: Sequence[str], rng: random.Random
) -> list[tuple[str, str]]:
    """Generate (paragraph, label) pairs. Notices vary in wording, and about half are embedded in ordinary text."""
    negatives = [*background, *HARD_NEGATIVES]

    def maybe_add_context(sentence: str) -> str:
        return (
            sentence
            if rng.random() < 0.5
            else " ".join(rng.sample([sentence, rng.choice(negatives)], 2))
        )

    def sample_notice(family: LicenseFamily) -> str:
        chosen = rng.choice(family.names + family.notices)
        return (
            chosen
            if chosen in family.notices
            else rng.choice(NOTICE_FORMATS).format(
                chosen + rng.choice(VERSION_SUFFIXES)
            )
        )

    synthetic_names = tuple(
        f"the {''.join(rng.choices(string.ascii_lowercase, k=8))} License"
        for _ in range(30)
    )
    classes = {
        **families,
        UNKNOWN: LicenseFamily(OTHER_LICENSE_NAMES * 3 + synthetic_names),
    }
    examples = [(text, ORDINARY) for text in negatives]
    for _ in range(_EXAMPLES_PER_CLASS):
        examples += [
            (maybe_add_context(sample_notice(family)), label)
            for label, family in classes.items()
        ]
        examples += [
            (maybe_add_context(rng.choice(HARD_NEGATIVES)), ORDINARY),
            (" ".join(rng.choices(negatives, k=8)), ORDINARY),
        ]
        # Add single-word negatives so that one word alone is not classified as a notice.
        examples += [
            (rng.choice(rng.choice(NOTICE_FORMATS + HARD_NEGATIVES).split()), ORDINARY)
        ]
    rng.shuffle(examples)
    return examples


def train_license_model(
    background: Sequence[str] = (),
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
) -> LicenseModel:
    """Train the classifier on the families' notices, using notice-free ``background`` paragraphs as negatives.

    A fifth of the examples is held out to calibrate the probabilities by temperature scaling.
    """
    template_texts = {
        label: [*(name.removeprefix("the ") for name in family.names), *family.notices]
        for label, family in families.items()
    }
    names = [
        *OTHER_LICENSE_NAMES,
        *(name for family in families.values() for name in family.names),
    ]
    sentences = (
        notice_format.format(name) for notice_format in NOTICE_FORMATS for name in names
    )
    corpus = itertools.chain(
        *template_texts.values(), HARD_NEGATIVES, VERSION_SUFFIXES, sentences
    )
    vocabulary = {
        ngram: index
        for index, ngram in enumerate(
            Counter(itertools.chain(*map(_ngrams, corpus))), 1
        )
    }
    classes = [ORDINARY, UNKNOWN, *families]

    def encode_examples(
        examples: list[tuple[str, str]],
    ) -> tuple[_SparseFeatureMatrix, np.ndarray]:
        paragraphs, labels = zip(*examples, strict=True)
        return (
            _SparseFeatureMatrix(paragraphs, vocabulary),
            np.array(labels)[:, None] == classes,
        )

    examples = _generate_training_examples(families, background, random.Random(0))
    x_holdout, y_holdout = encode_examples(examples[: len(examples) // 5])
    x_train, y_train = encode_examples(examples[len(examples) // 5 :])
    flat_indices = (
        x_train.features[:, None] * len(classes) + np.arange(len(classes))
    ).ravel()

    def gradient(weights: np.ndarray) -> np.ndarray:
        errors = np.repeat(
            _softmax(x_train.times(weights)) - y_train, x_train.lengths, axis=0
        ) / len(y_train)
        return (
            np.bincount(flat_indices, errors.ravel(), weights.size).reshape(
                weights.shape
            )
            + _REGULARIZATION * weights
        )

    weights = minimize(
        gradient, np.zeros((len(vocabulary) + 1, len(classes))), steps=120, rate=0.3
    )
    logits = x_holdout.times(weights)
    scale = max(
        np.geomspace(0.5, 2, 25),
        key=lambda factor: np.log(_softmax(factor * logits)[y_holdout]).sum(),
    )
    templates = {
        label: [set(_ngrams(text)) for text in texts]
        for label, texts in template_texts.items()
    }
    return LicenseModel(classes, vocabulary, scale * weights, templates)


def sample_background_paragraphs(
    docs: DataFrame, max_paragraphs: int = 1_500
) -> list[str]:
    """Sample negative training paragraphs by hash, at most one per document, excluding possible notices."""
    hashed = docs.select(
        xxhash64("text").alias("draw"),
        split(make_valid_utf8("text"), "\n").alias("lines"),
    )
    line = get("lines", pmod("draw", size("lines")).cast("int"))
    eligible_line = when(length(line) <= _MAX_EXAMPLE_LENGTH, line).alias("line")
    lines = (
        row.line
        for row in hashed.select("draw", eligible_line)
        .orderBy("draw")
        .limit(max_paragraphs)
        .collect()
    )
    return [
        line
        for line in dict.fromkeys(lines)
        if line and not re.search(_NOTICE_CANDIDATE_PATTERN, line)
    ]


def scan_licenses(
    docs: DataFrame, model: LicenseModel | None = None, min_probability: float = 0.5
) -> DataFrame:
    """Add each text's ``notices`` and a sorted ``licenses`` array of its distinct confirmed families.

    Each notice has a zero-based ``paragraph`` index, ``family``, ``probability`` and ``template_match``. The
    family is "unknown" unless the top prediction reaches ``min_probability`` and matches a template.
    If no model is given, one is trained with ``sample_background_paragraphs(docs)`` as negatives.

    Every paragraph of every row is classified. Null and empty texts have no notices.
    """
    model = model or train_license_model(sample_background_paragraphs(docs))
    return_type = "array<struct<paragraph: int, family: string, probability: double, template_match: double>>"
    scan_udf = make_arrow_udf(
        lambda: lambda texts: (
            list(model.notices(text, min_probability)) for text in texts
        ),
        return_type,
    )
    scanned = docs.withColumn("notices", scan_udf(make_valid_utf8(text_or_empty())))
    return scanned.withColumn(
        "licenses", sort_array(array_except("notices.family", array(lit(UNKNOWN))))
    )
