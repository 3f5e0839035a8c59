"""Word shingle hashing and counts of the shingles exclusive to each document."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData

from cellmeter.llm.arrays import (
    binary_array,
    iter_bounded_slices,
    byte_view,
    distinct,
    run_offsets,
)
from cellmeter.llm.words import ASCII_SPACE, split_words
from cellmeter.session import get_shuffle_partitions

CHUNK_BYTES = 2 * 2**20

_PACKED_SCHEMA = "bucket int, numbers binary, owners binary"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLE_DOCS_SENTINEL = np.iinfo(np.int64).min
_TEXT_BYTES_PER_BUCKET = 16 * 2**20


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's shingles of `shingle_size` words.

    A text with fewer words yields one shingle; a text with no words yields none.
    """
    words = split_words(texts, ASCII_SPACE)
    encoded = words.strings.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    word_counts = np.diff(words.first_words)
    padded = np.insert(
        word_hashes[encoded.indices.to_numpy()],
        np.repeat(words.first_words[1:], shingle_size),
        0,
    )
    shingles = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        shingles = shingles * _HASH_MULTIPLIER + padded[offset : offset + len(shingles)]
    starts = words.first_words[:-1] + shingle_size * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    return [
        distinct(shingles[start:end].view(np.int64)) for start, end in zip(starts, ends)
    ]


def count_exclusive_shingles(
    texts: DataFrame, shingle_size: int, text_bytes: int
) -> DataFrame:
    """Return (doc_id, n_private), a lower bound on each document's number of exclusive shingles.

    Shingles are shuffled as 32-bit hashes, packed into one row per chunk and bucket; collisions
    can only lower the count. Shingles repeated within a chunk are deduplicated before the shuffle
    and given a sentinel document ID, so common lines do not cause skew. Documents with no
    exclusive shingles are omitted.
    """
    parallelism = texts.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET), parallelism)
    num_partitions = min(min_buckets, get_shuffle_partitions(texts.sparkSession))
    num_buckets = num_partitions * math.ceil(min_buckets / num_partitions)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"], CHUNK_BYTES):
                doc_shingles = shingle_sets(batch["text"][row_slice], shingle_size)
                hashes = np.concatenate(doc_shingles)
                keys, doc_ids = _split_singleton_keys(
                    (hashes >> 32) % num_buckets << 32 | hashes & 2**32 - 1,
                    np.repeat(
                        batch["doc_id"][row_slice].to_numpy(), [*map(len, doc_shingles)]
                    ),
                )
                yield _pack(keys >> 32, keys, doc_ids)

    def count_exclusive(bucket: pa.Table) -> pa.Table:
        _, doc_ids = _split_singleton_keys(*_unpack(bucket))
        doc_ids, counts = np.unique(
            doc_ids[doc_ids != _MULTIPLE_DOCS_SENTINEL], return_counts=True
        )
        doc_buckets = (doc_ids.view(np.uint64) * _HASH_MULTIPLIER >> 32) % num_buckets
        return pa.table(_pack(doc_buckets, counts, doc_ids))

    def sum_partial_counts(bucket: pa.Table) -> pa.Table:
        counts, doc_ids = _unpack(bucket)
        unique_ids, inverse = np.unique(doc_ids, return_inverse=True)
        return pa.table(
            {
                "doc_id": unique_ids,
                "n_private": np.bincount(inverse, counts).astype(int),
            }
        )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(num_partitions, "bucket").groupBy("bucket")

    partial_counts = group_by_bucket(
        texts.mapInArrow(bucket_shingles, _PACKED_SCHEMA)
    ).applyInArrow(count_exclusive, _PACKED_SCHEMA)
    return group_by_bucket(partial_counts).applyInArrow(
        sum_partial_counts, "doc_id long, n_private long"
    )


def _split_singleton_keys(
    keys: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return deduplicated (keys, doc_ids), with singleton keys first and in input order.

    Each repeated key follows once, paired with `_MULTIPLE_DOCS_SENTINEL`.
    """
    order = np.argsort(keys)
    offsets = run_offsets(keys[order])
    first_indices = order[offsets[:-1]]
    is_singleton_run = np.diff(offsets) == 1
    singleton_mask = np.zeros(len(keys), bool)
    singleton_mask[first_indices[is_singleton_run]] = True
    duplicate_keys = keys[first_indices[~is_singleton_run]]
    sentinel_ids = np.full(len(duplicate_keys), _MULTIPLE_DOCS_SENTINEL)
    return np.append(keys[singleton_mask], duplicate_keys), np.append(
        doc_ids[singleton_mask], sentinel_ids
    )


def _pack(
    buckets: np.ndarray, values: np.ndarray, doc_ids: np.ndarray
) -> pa.RecordBatch:
    """Pack values into one row per bucket, preserving `doc_ids` order for shuffle compression."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(buckets[order])
    return pa.record_batch(
        {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int32),
            "numbers": binary_array(values[order].astype("<u4"), 4 * offsets).cast(
                pa.binary()
            ),
            "owners": binary_array(doc_ids[order].astype("<i8"), 8 * offsets).cast(
                pa.binary()
            ),
        }
    )


def _unpack(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values, doc_ids = (
        byte_view(column.combine_chunks())[0] for column in bucket.columns[1:]
    )
    return values.view("<u4"), doc_ids.view("<i8")
