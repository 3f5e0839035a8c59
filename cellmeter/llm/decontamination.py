"""Detect benchmark contamination in training text using one FM-index per shard.

Each task indexes its documents one shard at a time and looks up the benchmark n-grams in the
index, so the corpus is never shuffled and frequent n-grams or large sources cannot cause skew.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.arrays import (
    iter_bounded_chunks,
    distinct,
    ranges,
    run_offsets,
    merge_ranges,
)
from cellmeter.llm.columns import (
    SPANS_SCHEMA,
    with_struct_fields,
    remove_spans,
    let,
    merge_spans,
)
from cellmeter.llm.fm_index import FmIndex
from cellmeter.llm.words import ASCII_NON_ALPHANUMERIC, Words, split_words
from cellmeter.workspace import materialize

_BREAK, _FIRST_WORD = 1, 2
_NO_ID = -1
_MATCHES_SCHEMA = f"n_words long, word_spans {SPANS_SCHEMA}, byte_spans {SPANS_SCHEMA}, item_ids array<string>"


class _BenchmarkNgrams(NamedTuple):
    """The n-grams of a block of benchmark items, stored as ranges over the items' word symbols."""

    vocabulary: pa.Array
    item_ids: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    items: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 * 2**20,
    block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Flag the spans of each `text` that match an n-gram from `benchmark` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram
    is `window` consecutive words of an item, or the entire item if it is shorter. All rows are
    preserved, including duplicates, and these columns are added or overwritten:

    - `n_words`, `n_hit` (the number of words covered by a match) and `contaminated`;
    - `word_spans`, the merged spans of matched words, and `byte_spans`, the same spans in UTF-8
      bytes, each extended to the next word or the end of the text;
    - `item_ids`, the distinct ids of the matched items, as sorted strings.

    A document or item with null or empty text has no words. Items with a null id are matched but
    omitted from `item_ids`. Texts are never split or truncated; a long text enlarges its shard.
    The benchmark is sent to tasks in blocks of about `block_bytes`, with one pass over `docs` per
    block.
    """
    blocks = _iter_ngram_blocks(benchmark, window, block_bytes)
    annotated = with_struct_fields(docs, _find_ngram_matches(next(blocks), shard_bytes))
    for block in blocks:
        annotated = with_struct_fields(
            materialize(annotated, "hits"),
            let(_find_ngram_matches(block, shard_bytes), _merge_with_previous_matches),
        )
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        "word_spans", zero, lambda acc, span: acc + span.end - span.start
    )
    return annotated.withColumns(
        {
            "item_ids": F.sort_array("item_ids"),
            "n_hit": n_hit,
            "contaminated": n_hit > 0,
        }
    )


def remove_contamination(annotated: DataFrame) -> DataFrame:
    """Remove the spans flagged by `find_contamination` from `text`; clean texts are unchanged."""
    cleaned = remove_spans(F.col("text"), F.col("byte_spans")).cast("string")
    return annotated.withColumn(
        "text", F.when(F.col("contaminated"), cleaned).otherwise(F.col("text"))
    )


def _iter_ngram_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkNgrams]:
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_blocks = math.ceil((total_bytes or 1) / block_bytes)
    for block_idx in range(n_blocks):
        in_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_idx
        yield _build_benchmark_ngrams(
            items.filter(in_block).distinct().toArrow(), window
        )


def _build_benchmark_ngrams(items: pa.Table, window: int) -> _BenchmarkNgrams:
    words = split_words(items["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
    encoded_words = words.strings.dictionary_encode()
    ids = items["item_id"].combine_chunks()
    encoded_ids = ids.dictionary_encode()
    n_words = np.diff(words.first_words)
    lengths = np.minimum(n_words, window)
    ngram_counts = np.where(n_words > 0, n_words - lengths + 1, 0)
    return _BenchmarkNgrams(
        vocabulary=encoded_words.dictionary,
        item_ids=encoded_ids.dictionary,
        symbols=encoded_words.indices.to_numpy() + _FIRST_WORD,
        starts=ranges(words.first_words[:-1], ngram_counts),
        lengths=np.repeat(lengths, ngram_counts),
        items=np.repeat(encoded_ids.indices.fill_null(_NO_ID).to_numpy(), ngram_counts),
    )


def _find_ngram_matches(ngrams: _BenchmarkNgrams, shard_bytes: int) -> Column:
    @F.arrow_udf(_MATCHES_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for shard in iter_bounded_chunks(batches, shard_bytes):
            yield _search_shard(shard, ngrams)

    return search_shards(F.col("text").cast("string"))


def _merge_with_previous_matches(hits: Column) -> Column:
    spans = [
        merge_spans(F.concat(name, hits[name])).alias(name)
        for name in ("word_spans", "byte_spans")
    ]
    return F.struct(
        *spans, F.array_union("item_ids", hits["item_ids"]).alias("item_ids")
    )


def _search_shard(texts: pa.Array, ngrams: _BenchmarkNgrams) -> pa.StructArray:
    """Index the texts, search for all n-grams and group the matches by text.

    Positions are word offsets within the shard, counting one separator after each text.
    """
    words = split_words(texts, ASCII_NON_ALPHANUMERIC)
    text_offsets = words.first_words + np.arange(len(texts) + 1)
    index, indexed_positions = _index_words(words, ngrams.vocabulary)
    first_rows, counts = index.search(ngrams.symbols, ngrams.starts, ngrams.lengths)

    # Deduplicate n-grams by (first FM-index row, length) so each is located only once.
    dedup_keys = first_rows << 32 | ngrams.lengths
    matched = np.flatnonzero(counts)
    matched = matched[np.argsort(dedup_keys[matched])]
    group_offsets = run_offsets(dedup_keys[matched])
    unique_ngrams = matched[group_offsets[:-1]]
    positions = indexed_positions[
        index.locate(ranges(first_rows[unique_ngrams], counts[unique_ngrams]))
    ]
    ngram_idx = np.repeat(np.arange(len(unique_ngrams)), counts[unique_ngrams])

    text_idx = _find_text_indices(text_offsets, positions)
    items = _group_items_by_text(
        text_idx, ngram_idx, ngrams.items[matched], group_offsets, len(texts)
    )
    spans = merge_ranges(
        positions, positions + ngrams.lengths[unique_ngrams[ngram_idx]]
    )
    return pa.StructArray.from_arrays(
        [
            np.diff(words.first_words),
            *_group_spans_by_text(words, text_offsets, *spans),
            pa.ListArray.from_arrays(items.offsets, ngrams.item_ids.take(items.values)),
        ],
        ["n_words", "word_spans", "byte_spans", "item_ids"],
    )


def _group_items_by_text(
    text_idx: np.ndarray,
    ngram_idx: np.ndarray,
    items: np.ndarray,
    offsets: np.ndarray,
    n_texts: int,
) -> pa.ListArray:
    """Return the distinct items matched in each text; `offsets` delimit each n-gram's `items`.

    Many items may share an n-gram, so texts are processed one at a time to limit memory use.
    """
    occurrences = distinct(text_idx << 32 | ngram_idx)
    items_per_text = [items[:0]] * n_texts
    for start, end in pairwise(run_offsets(occurrences >> 32)):
        text_ngrams = occurrences[start:end] & (2**32 - 1)
        matched_items = distinct(
            items[
                ranges(
                    offsets[text_ngrams],
                    offsets[text_ngrams + 1] - offsets[text_ngrams],
                )
            ]
        )
        items_per_text[occurrences[start] >> 32] = matched_items[
            matched_items != _NO_ID
        ]
    return pa.array(items_per_text, pa.list_(pa.int32()))


def _index_words(words: Words, vocabulary: pa.Array) -> tuple[FmIndex, np.ndarray]:
    """Build an FM-index and return it with a mapping from index positions to shard positions.

    A match cannot cross a text boundary or an out-of-vocabulary word, so each run of those is
    collapsed into a single `_BREAK` symbol.
    """
    word_ids = (
        pc.index_in(words.strings, vocabulary)
        .fill_null(_BREAK - _FIRST_WORD)
        .to_numpy()
    )
    symbols = np.insert(word_ids + _FIRST_WORD, words.first_words[1:], _BREAK)
    is_word = symbols != _BREAK
    positions = np.flatnonzero(is_word | np.roll(is_word, 1))
    return FmIndex(symbols[positions], _FIRST_WORD + len(vocabulary)), positions


def _group_spans_by_text(
    words: Words, text_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[pa.ListArray]:
    """Convert ranges of shard positions to per-text lists of word spans and byte spans."""
    text_idx = _find_text_indices(text_offsets, starts)
    word_spans = np.stack([starts, ends]) - text_idx
    word_starts = np.append(words.starts, words.first_bytes[-1])
    byte_spans = np.minimum(word_starts[word_spans], words.first_bytes[text_idx + 1])
    return [
        _build_list_array(
            text_idx,
            pa.StructArray.from_arrays([*spans], ["start", "end"]),
            len(text_offsets) - 1,
        )
        for spans in (
            word_spans - words.first_words[text_idx],
            byte_spans - words.first_bytes[text_idx],
        )
    ]


def _find_text_indices(text_offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(text_offsets, positions, side="right") - 1


def _build_list_array(
    row_idx: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    offsets = np.searchsorted(row_idx, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)
