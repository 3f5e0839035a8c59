import random

import pytest

from cellmeter.llm import queries
from cellmeter.llm.repeats import remove_duplicate_substrings
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    column,
    create_docs_df,
    replace_random_words,
    generate_text,
    read_table_columns,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def test_sample_documents_match_brute_force(spark, tiny_dir):
    docs = read_table_columns(tiny_dir, "documents", "doc_id", "text")
    results = brute_force.without_repeats([text for _, text in docs], 200)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            span_count,
            brute_force.sha256(kept_bytes),
        )
        for (doc_id, text), (kept_bytes, span_count) in zip(docs, results)
    ]
    assert collect_sorted_rows(queries.suffix_array_dedup(spark, tiny_dir)) == expected


@pytest.mark.parametrize(("min_bytes", "shard_bytes"), [(200, 8_000), (13, 2_000)])
def test_finds_duplicate_substrings_across_shards(
    spark, no_broadcast, min_bytes, shard_bytes
):
    rng = random.Random(0)
    passage = generate_text("passage", 150, "cc")
    long_text = generate_text("long", 5_000, "bb")
    at_threshold = generate_text("exact", 99)[:min_bytes]
    below_threshold = generate_text("short", 99)[: min_bytes - 1]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        f"<{at_threshold}>",
        f"({at_threshold})",
        f"<{below_threshold}>",
        f"({below_threshold})",
    ]
    texts += [
        "=" * min_bytes,
        "+" * (min_bytes + 1),
        "ab" * 900,
        "\0" * 500,
        "é" * 300 + "è",
    ]
    texts += [
        long_text,
        replace_random_words(long_text[9_000:15_000], 9, 1),
        passage[:150],
        passage[150:300],
    ]
    for seed in range(150):
        start = rng.randrange(500)
        excerpt = passage[start : start + rng.randrange(400)]
        texts.append(
            f"{generate_text(seed, 20, 'cc')}{excerpt}{generate_text(-seed, 20)}"
        )
    deduplicated_df = remove_duplicate_substrings(
        create_docs_df(spark, texts), min_bytes, shard_bytes
    )
    results = [
        (kept_bytes, len(spans))
        for kept_bytes, spans in column(deduplicated_df, "kept_bytes", "repeated_spans")
    ]
    assert results == brute_force.without_repeats(texts, min_bytes)


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    duplicate_text, unique_text, null_id_text = (
        generate_text(seed, 60) for seed in range(3)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, null_id_text),
        (None, duplicate_text + "!"),
        (None, None),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "doc", "data", "spans", "kept_bytes"
    )
    expected = [(1, b""), (1, b""), (1, unique_text.encode())]
    expected += [(None, null_id_text.encode()), (None, b"!"), (None, b"")]
    deduplicated_df = remove_duplicate_substrings(docs_df).select(
        "doc_id", "kept_bytes", "spans"
    )
    assert collect_sorted_rows(deduplicated_df) == collect_sorted_rows(
        [(*row, "extra") for row in expected]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(create_docs_df(spark, [])).count() == 0
