"""Brute-force reference implementations of the exact operators."""

import hashlib
import re
from collections import Counter
from itertools import combinations

_ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"
_LICENSE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def tokenize_lowercase(
    text: str | None, pattern: str = _ALPHANUMERIC_WORD_PATTERN
) -> list[str]:
    return re.findall(pattern, (text or "").encode().lower().decode())


def make_shingles(words: list[str], width: int) -> list[tuple]:
    """Return all shingles of `width` words. Shorter non-empty input gives a single shingle."""
    return [
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    ]


def find_license_mentions(text: str | None) -> tuple:
    words = tokenize_lowercase(text)
    matches = [
        (pos, label)
        for phrase, label in _LICENSE_FAMILIES.items()
        for pos, shingle in enumerate(make_shingles(words, len(phrase.split())))
        if " ".join(shingle) == phrase
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def find_jaccard_components(
    docs: list[tuple], width: int = 5, threshold_pct: int = 80
) -> list[tuple]:
    shingles = {
        doc_id: set(
            make_shingles(tokenize_lowercase(text, _NON_WHITESPACE_PATTERN), width)
        )
        for doc_id, text in docs
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, left), (right_id, right) in combinations(shingles.items(), 2):
        if 100 * min(len(left), len(right)) < threshold_pct * max(
            len(left), len(right)
        ):
            continue
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_pct * (
            len(left) + len(right) - overlap
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(components[doc_id])) for doc_id in shingles
    ]


def find_high_confidence_pii(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(value: str) -> bool:
        terms = (
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return sum(sum(divmod(term, 10)) for term in terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda ip: all(int(n) <= 255 for n in ip.split(".")),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda card: 12 <= len(extract_digits(card)) <= 19 and is_luhn_valid(card),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda phone: 9 <= len(extract_digits(phone)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_text_statistics(text: str | None) -> tuple:
    words = re.findall(_NON_WHITESPACE_PATTERN, text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(_NON_WHITESPACE_PATTERN, line)
    ]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def without_repeats(
    texts: list[str | None], min_length: int
) -> list[tuple[bytes, int]]:
    """Remove repeated substrings and return each text's remaining bytes and removed span count."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + min_length]
        for data in encoded
        for i in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for i in range(len(data) - min_length + 1):
            if counts[data[i : i + min_length]] > 1:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append((remaining, len(re.findall(b"\1+", duplicate_mask))))
    return results


def compute_contamination(
    texts: list[str | None], items: list[tuple], width: int = 10
) -> list[tuple]:
    """Return each text's word count, contaminated word count and sorted matching item IDs."""
    item_ids_by_shingle: dict[tuple, set] = {}
    for item_id, text in items:
        for shingle in make_shingles(tokenize_lowercase(text), width):
            item_ids_by_shingle.setdefault(shingle, set()).add(item_id)
    lengths = {len(shingle) for shingle in item_ids_by_shingle}
    results = []
    for words in map(tokenize_lowercase, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if ids := item_ids_by_shingle.get(tuple(words[i : i + length])):
                    matched_positions.update(range(i, i + length))
                    matched_ids.update(
                        str(item_id) for item_id in ids if item_id is not None
                    )
        results.append((len(words), len(matched_positions), sorted(matched_ids)))
    return results
