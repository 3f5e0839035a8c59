"""Vectorized tokenization into lowercased words, without creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cellmeter.llm.arrays import binary_array, byte_view, lengths_to_offsets

ASCII_SPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOWER_CASE = bytes(range(256)).lower()


class Words(NamedTuple):
    """The words of a batch of concatenated texts.

    `first_words` and `first_bytes` hold the word and byte offsets of the text boundaries.
    `starts` holds the byte offset of each word.
    """

    strings: pa.Array
    starts: np.ndarray
    first_words: np.ndarray
    first_bytes: np.ndarray


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on runs of `separators` bytes and lowercase A-Z. Null texts yield no words."""
    data, text_offsets = byte_view(texts)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(raw_bytes) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts
    strings = binary_array(
        raw_bytes.translate(_LOWER_CASE, separators), lengths_to_offsets(lengths)
    )
    return Words(strings, starts, np.searchsorted(starts, text_offsets), text_offsets)
