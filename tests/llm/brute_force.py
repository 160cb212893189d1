"""Brute-force reference implementations that share no code with the corpus operators they verify."""

import re
from collections import Counter, defaultdict
from fractions import Fraction

WORD = r"[^\x20\x09-\x0D]+"
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def runs(items, n):
    return [items[start : start + n] for start in range(len(items) - n + 1)]


def remove_repeated_spans(texts, n):
    """Yield the removed spans and the remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(ngram for encoded in encoded_texts for ngram in runs(encoded, n))
    for encoded in encoded_texts:
        mask = bytearray(len(encoded))
        for start, ngram in enumerate(runs(encoded, n)):
            if counts[ngram] > 1:
                mask[start : start + n] = b"x" * n
        remaining = bytes(
            byte for byte, is_masked in zip(encoded, mask, strict=True) if not is_masked
        )
        yield [match.span() for match in re.finditer(b"x+", mask)], remaining


def count_words_in_repeats(texts, n):
    """Yield the number of words in each text covered by an n-gram that occurs more than once in the corpus."""
    ngrams_by_text = [runs(tuple(re.findall(WORD, text or "")), n) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram in ngrams)
    for ngrams in ngrams_by_text:
        yield len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for offset in range(n)
            }
        )


def shingles(text):
    words = tuple(re.findall(WORD, lower(text)))
    return set(runs(words, min(5, len(words)))) if words else set()


def find_near_duplicate_components(texts, similarity):
    """Return the lowest index in each text's connected component of the Jaccard similarity graph."""
    shingle_sets = [shingles(text) for text in texts]
    inverted_index = defaultdict(list)
    parent = list(range(len(texts)))
    threshold = Fraction(str(similarity))

    def find_root(index):
        return index if parent[index] == index else find_root(parent[index])

    for index, shingle_set in enumerate(shingle_sets):
        for candidate, overlap in Counter(
            candidate
            for shingle in shingle_set
            for candidate in inverted_index[shingle]
        ).items():
            if 2 * overlap >= len(shingle_set) and overlap >= threshold * len(
                shingle_set | shingle_sets[candidate]
            ):
                min_root, max_root = sorted((find_root(index), find_root(candidate)))
                parent[max_root] = min_root
        for shingle in shingle_set:
            inverted_index[shingle].append(index)
    return [find_root(index) for index in range(len(texts))]


def contamination(texts, benchmark_items):
    """Match each text against the (ID, text) items and yield its word count, matched word count and matched item IDs."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark_items:
        if words := tokenize(text):
            for ngram in runs(words, min(13, len(words))):
                item_ids_by_ngram[ngram].add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for words in map(tokenize, texts):
        matched_positions, matched_item_ids = set(), set()
        for n in ngram_sizes:
            for start, ngram in enumerate(runs(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        yield len(words), len(matched_positions), sorted(matched_item_ids - {None})


def base_personal_data(text):
    """Return (PII type, start, end) for every valid match of ``PII_PATTERNS``."""

    def is_valid(pii_type, value):
        digits = [int(char) for char in value if char.isdigit()]
        if pii_type == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if pii_type == "card":
            luhn_doubled_sum = sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            return (
                13 <= len(digits) <= 19
                and (sum(digits[::-2]) + luhn_doubled_sum) % 10 == 0
            )
        return pii_type == "email" or 9 <= len(digits) <= 15

    return [
        (pii_type, *match.span())
        for pii_type, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    ]


def text_statistics(text):
    """Return counts of words, characters in words, symbols, duplicate lines and words in repeated 5-grams."""
    words = tuple(re.findall(WORD, text or ""))
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    counts = Counter(runs(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(runs(words, 5))
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
