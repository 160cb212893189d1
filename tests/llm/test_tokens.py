"""Check that token counts for chunked texts match the tokenizers' counts for the full texts."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cellmeter.llm.batches import batch_by_size
from cellmeter.llm.tokens import PIECE_CHARS, count_tokens
from tests.llm.support import (
    documents,
    collect_sorted_by_doc_id,
    generate_prose,
    vocabulary,
)

FRAGMENTS = [
    *"    .,!\n\t1_Σİ😀\u0301\xa0\x1c",
    "word",
    "It",
    "'s",
    "'ll",
    "漢字",
    "<|endoftext|>",
    "<s>",
    "\u2581",
]


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
@pytest.mark.parametrize("piece_chars", [1, PIECE_CHARS])
def test_chunking_at_safe_spaces_preserves_token_counts(spark, name, piece_chars):
    path = vocabulary(name)
    texts = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=60)) for seed in range(400)
    ]
    texts += [generate_prose(20_000, 0), "x" * 3_000, "", " "]
    if name.endswith(".json"):
        encodings = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    else:
        encodings = SentencePieceProcessor(model_file=path).encode(texts)
    counts_df = count_tokens(
        documents(spark, [*texts, None]).coalesce(2), path, piece_chars
    )
    assert collect_sorted_by_doc_id(counts_df, "n_tokens") == [
        (len(encoding),) for encoding in [*encodings, []]
    ]


def test_batches_are_bounded_by_size_and_preserve_order():
    assert list(batch_by_size(["aa", "b", "cccccc", "", "d", "eee"], 4)) == [
        ["aa", "b"],
        ["cccccc"],
        ["", "d", "eee"],
    ]
