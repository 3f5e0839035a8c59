"""Byte-level BPE encoding and decoding of a corpus with a pretrained vocabulary.

Tasks process texts in chunks and run BPE once per distinct pre-tokenized piece in each chunk. No
shuffle is needed; only the vocabulary is sent to the tasks.
"""

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.arrays import (
    binary_array,
    iter_bounded_chunks,
    byte_view,
    lengths_to_offsets,
)
from cellmeter.llm.bpe_merges import PairRanks, merge_pieces
from cellmeter.llm.columns import with_struct_fields

# The pre-tokenization pattern used to train the 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits that are newer than tiktoken's Unicode tables; it treats them as symbols.
_NEWER_UNICODE_RANGES = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F
    12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2
    18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
_NEWER_UNICODE_PATTERN = regex.sub(
    r"\s*(\w+)", lambda match: chr(int(match[1], 16)), f"[{_NEWER_UNICODE_RANGES}]"
)

_CHUNK_BYTES = 3 * 2**20


class Tokenizer:
    """Byte-level BPE tokenizer defined by a vocabulary and a pre-tokenization pattern.

    The vocabulary must be in rank order and include all 256 single-byte tokens. Packed ids are
    little-endian uint32, the format that training data loaders memory-map.
    """

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        self._tokens = pa.array(tokens, pa.large_binary())
        self._ranks = PairRanks(tokens)
        self._pattern = regex.compile(pattern)

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a local `.tiktoken` file, which has a base64 token and its rank on each line."""
        entries = map(bytes.split, Path(path).read_bytes().strip().splitlines())
        token_by_rank = {int(rank): base64.b64decode(token) for token, rank in entries}
        return cls(
            [token_by_rank.get(rank, b"") for rank in range(max(token_by_rank) + 1)],
            pattern,
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, treating nulls as empty.

        Pieces that are already in the vocabulary skip BPE merging.
        """
        newer_unicode_flags = pc.match_substring_regex(
            texts, _NEWER_UNICODE_PATTERN
        ).to_pylist()
        pieces_per_text = [
            pa.array(
                self._split(text.as_py() or "", has_newer_unicode), pa.large_binary()
            )
            for text, has_newer_unicode in zip(texts, newer_unicode_flags, strict=True)
        ]
        pieces = pa.concat_arrays(pieces_per_text).dictionary_encode()
        vocab_ids = pc.index_in(pieces.dictionary, self._tokens)
        single_token_ids = vocab_ids.fill_null(0).to_numpy().astype("<u4")
        encoded = pc.if_else(
            vocab_ids.is_valid(),
            binary_array(single_token_ids, 4 * np.arange(len(single_token_ids) + 1)),
            merge_pieces(pieces.dictionary, self._ranks),
        )
        return _concatenate(
            encoded.take(pieces.indices),
            lengths_to_offsets([*map(len, pieces_per_text)]),
        )

    def decode(self, packed: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to bytes, treating nulls as empty."""
        data, offsets = byte_view(packed)
        return _concatenate(self._tokens.take(data.view("<u4")), offsets // 4)

    def _split(self, text: str, has_newer_unicode: bool | None) -> list[str]:
        """Pre-tokenize `text`, treating newer Unicode characters as symbols to match tiktoken."""
        if not has_newer_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(_NEWER_UNICODE_PATTERN, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize `text` and add `token_ids` and `n_tokens`, with no truncation or special tokens.

    `token_ids` is an array, or a binary value if `packed`. `with_decoded` also adds `decoded`, the
    round-tripped bytes, for auditing. Null or empty text produces no ids. Ties between pairs are
    merged leftmost first, and a piece of n bytes takes O(n log n) in the worst case. All rows are
    preserved, including duplicates, and existing columns with the same names are overwritten.
    """
    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"

    @F.arrow_udf(f"{schema}, decoded binary" if with_decoded else schema)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_bounded_chunks(batches, _CHUNK_BYTES):
            ids = tokenizer.encode(texts)
            fields = {
                "token_ids": ids.cast(pa.binary()) if packed else _unpack(ids),
                "n_tokens": pc.divide(pc.binary_length(ids), 4),
            }
            if with_decoded:
                fields["decoded"] = tokenizer.decode(ids).cast(pa.binary())
            yield pa.StructArray.from_arrays(fields.values(), list(fields))

    return with_struct_fields(docs, encode(F.make_valid_utf8("text")))


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode `token_ids` (an array or packed binary), adding or overwriting `decoded`.

    The result is binary because a slice of ids may end mid-character. Null input is treated as
    empty, null ids within an array are skipped, and an out-of-vocabulary id raises an error.
    """

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in iter_bounded_chunks(map(_pack, batches), _CHUNK_BYTES):
            yield tokenizer.decode(ids).cast(pa.binary())

    return df.withColumn("decoded", decode("token_ids"))


def _concatenate(parts: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    data, offsets = byte_view(parts)
    return binary_array(data, offsets[group_offsets])


def _unpack(packed: pa.Array) -> pa.ListArray:
    data, offsets = byte_view(packed)
    return pa.ListArray.from_arrays((offsets // 4).astype(np.int32), data.view("<i4"))


def _pack(ids: pa.Array) -> pa.Array:
    if not pa.types.is_list(ids.type):
        return ids
    values = ids.flatten()
    non_null_offsets = lengths_to_offsets(
        values.is_valid().to_numpy(zero_copy_only=False)
    )
    offsets = non_null_offsets[
        lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    ]
    return binary_array(values.drop_null().to_numpy().astype("<u4"), 4 * offsets)
