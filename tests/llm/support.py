"""Helpers for building small synthetic text corpora."""

import os
import random

import pyarrow as pa

from tests.support import LONG, TEXT, make_df, collect_rows

DOCUMENTS_ARROW_SCHEMA = pa.schema(
    {"doc_id": LONG, "text": TEXT, "lang": TEXT, "source": TEXT, "n_chars": LONG}
)
ITEMS_ARROW_SCHEMA = pa.schema({"item_id": LONG, "text": TEXT})
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouéü"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def words(count, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(word_count, seed):
    """Generate text with eight words per sentence and three sentences per line."""
    tokens = words(word_count, seed)
    sentences = [
        " ".join(tokens[start : start + 8]).capitalize() + "."
        for start in range(0, word_count, 8)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def documents(spark, texts, source="web"):
    """Build a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_df(
        spark,
        DOCUMENTS_ARROW_SCHEMA,
        [
            (doc_id, text, "en", source, len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
    )


def collect_sorted_by_doc_id(df, *columns):
    """Collect the given columns, ordered by ``doc_id``."""
    return [
        row[1:]
        for row in sorted(
            collect_rows(df.select("doc_id", *columns)), key=lambda row: row[0]
        )
    ]
