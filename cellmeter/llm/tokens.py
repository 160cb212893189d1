"""Counts tokens in evenly sized Arrow batches, returning only the counts."""

import os
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from cellmeter.llm.batches import make_arrow_udf, batch_by_size
from cellmeter.llm.expressions import text_or_empty

PIECE_CHARS = 512
BATCH_BYTES = 32 << 10

# For tokenizers that pre-tokenize into words, no token spans a single space between a word and a letter.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=[\w.,;:!?]) (?=[^\W\d_])")


@dataclass(frozen=True)
class Encoder:
    """A tokenizer wrapper that returns token counts instead of token ids."""

    lengths: Callable[[list[str]], Iterable[int]]
    adds_leading_space: bool

    @staticmethod
    def load(vocabulary: bytes, suffix: str) -> "Encoder":
        if suffix == ".model":
            from sentencepiece import SentencePieceProcessor

            processor = SentencePieceProcessor(model_proto=vocabulary)
            adds_space = processor.encode("a", out_type=str)[0].startswith(
                "\N{LOWER ONE EIGHTH BLOCK}"
            )
            return Encoder(
                lambda texts: map(len, processor.encode(texts, num_threads=1)),
                adds_space,
            )

        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_buffer(vocabulary)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return Encoder(
            lambda texts: map(
                len, tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            ),
            False,
        )

    def pieces(self, text: str, chunk_chars: int) -> Iterator[str]:
        """Splits text at the first safe space after every ``chunk_chars`` characters, preserving the token count."""
        start = 0
        while space := _SAFE_SPLIT_PATTERN.search(text, start + chunk_chars):
            yield text[start : space.start()]
            start = space.end() if self.adds_leading_space else space.start()
        yield text[start:]

    def count(self, texts: Iterable[str], chunk_chars: int) -> Iterable[int]:
        """Returns the number of tokens in each text."""
        counts: dict[int, int] = {}
        chunks = (
            (index, chunk)
            for index, text in enumerate(texts)
            for chunk in self.pieces(text, chunk_chars)
        )
        for batch in batch_by_size(
            chunks, BATCH_BYTES, lambda entry: len(entry[1].encode())
        ):
            for (index, _), length in zip(
                batch, self.lengths([chunk for _, chunk in batch]), strict=True
            ):
                counts[index] = counts.get(index, 0) + length
        return counts.values()


def count_tokens(
    docs: DataFrame, vocabulary_file: str | Path, chunk_chars: int = PIECE_CHARS
) -> DataFrame:
    """Adds ``n_tokens``: the token count of each full text, excluding BOS and EOS tokens.

    ``vocabulary_file`` is a Hugging Face tokenizers ``.json`` or a SentencePiece ``.model``. It is read on the driver
    and broadcast, so executors don't need the file. Null and empty texts have zero tokens, invalid UTF-8 is treated
    as U+FFFD, and duplicate rows are each counted. Text with no safe split point is encoded as a single chunk.
    """
    path = Path(vocabulary_file)
    if path.suffix not in (".json", ".model"):
        raise ValueError(f"{path.name} is neither a .json nor a .model vocabulary")
    vocabulary = docs.sparkSession.sparkContext.broadcast(path.read_bytes())
    suffix = path.suffix

    def make_token_counter() -> Callable[[Iterable[str]], Iterable[int]]:
        encoder = Encoder.load(vocabulary.value, suffix)
        return lambda texts: encoder.count(texts, chunk_chars)

    return docs.withColumn(
        "n_tokens",
        make_arrow_udf(make_token_counter, "long")(make_valid_utf8(text_or_empty())),
    )
