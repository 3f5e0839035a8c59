import random

import pytest

from cellmeter.llm import queries
from cellmeter.llm.decontamination import remove_contamination, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    column,
    create_docs_df,
    generate_text,
    read_table_columns,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan, collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def test_sample_documents_match_brute_force(spark, sample_dir):
    docs = read_table_columns(sample_dir, "documents", "doc_id", "text")
    items = read_table_columns(sample_dir, "benchmark", "item_id", "text")
    reference_results = brute_force.compute_contamination(
        [text for _, text in docs], items
    )
    expected = [
        (doc_id, n_words, n_hit, len(ids), brute_force.sha256(",".join(ids)), n_hit > 0)
        for (doc_id, _), (n_words, n_hit, ids) in zip(docs, reference_results)
    ]
    result_df = queries.decontamination(spark, sample_dir)
    assert collect_sorted_rows(result_df) == expected
    assert "Exchange" not in get_physical_plan(result_df)


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 300}])
def test_contamination_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(0)

    def generate_random_text(size):
        return "".join(
            rng.choices(["a ", "A, ", "b\n", "é ", "É-", "c7 ", "d"], k=size)
        )

    items = [(n, generate_random_text(rng.randint(4, 14))) for n in range(30)]
    items += [
        *items[:3],
        (100, items[5][1]),
        (5, "x"),
        (None, "12 34"),
        (40, None),
        (41, "..."),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *map(generate_random_text, range(150)),
        f"{generate_text(1, 100_000)} {items[9][1]}",
    ]
    result_df = find_contamination(
        create_docs_df(spark, texts), create_df(spark, items, ITEMS_SCHEMA), 5, **sizes
    )
    expected = brute_force.compute_contamination(texts, items, 5)
    assert column(result_df, "n_words", "n_hit", "item_ids") == expected


def test_removes_overlapping_matches_as_one_span(spark):
    items_df = with_conflicting_columns(
        create_df(spark, [(1, "é b c"), (2, "c d")], ITEMS_SCHEMA), "n_words"
    )
    rows = [(None, "Ö, é B c d! Then c d.")] * 2 + [(1, "é b"), (2, "c"), (3, None)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "n_hit", "item_ids"
    )
    cleaned_df = remove_contamination(find_contamination(docs_df, items_df))
    expected = [("Ö, Then ", 6)] * 2 + [("é b", 0), ("c", 0), (None, 0)]
    assert column(cleaned_df, "text", "n_hit") == expected


def test_handles_empty_input(spark):
    items_df = create_df(spark, [(1, "a")], ITEMS_SCHEMA)
    result_df = find_contamination(create_docs_df(spark, ["a b"]), items_df.limit(0))
    assert column(result_df, "n_words", "contaminated") == [(2, False)]
    assert find_contamination(create_docs_df(spark, []), items_df).count() == 0
