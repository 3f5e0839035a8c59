import random

import pytest

from cellmeter.llm import queries
from cellmeter.llm.jaccard import drop_near_duplicates, jaccard_components
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_docs_df,
    replace_random_words,
    generate_text,
    read_table_columns,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows


def generate_near_duplicate_texts() -> list[str | None]:
    """Generate texts that exercise near-duplicate detection.

    Covers large duplicate clusters, cumulative edits, a transitive chain, a shared passage and
    pairs at the similarity threshold.
    """
    rng = random.Random(0)
    base_text = generate_text("base", 120)
    variants = [generate_text("drift", 100)]
    for seed in range(120):
        variants.append(
            replace_random_words(rng.choice(variants), rng.randint(1, 4), seed)
        )
    unique_words = [f"w{number}" for number in range(400)]
    chain = [" ".join(unique_words[start : start + 94]) for start in range(0, 200, 10)]
    threshold_texts = [
        " ".join(f"v{n}" for n in range(size + 4)) for size in (100, 80, 63)
    ]
    long_text = generate_text("long", 30_000)
    return [
        *EDGE_CASE_TEXTS * 2,
        *["Two  WORDS", "two\twords", "two words more", "É a", "é a"],
        *[base_text] * 40,
        *(replace_random_words(base_text, 1, seed) for seed in range(80)),
        *(
            f"{generate_text(seed, seed)} {generate_text('passage', 60)}"
            for seed in range(1, 40)
        ),
        *variants,
        *chain,
        *threshold_texts,
        *[
            long_text,
            replace_random_words(long_text, 300, 1),
            replace_random_words(long_text, 3_000, 2),
        ],
    ]


def test_sample_documents_match_brute_force(spark, tiny_dir):
    expected = brute_force.find_jaccard_components(
        read_table_columns(tiny_dir, "documents", "doc_id", "text")
    )
    assert collect_sorted_rows(queries.jaccard_join(spark, tiny_dir)) == expected


@pytest.mark.parametrize(
    ("width", "percent", "group_tokens"), [(5, 80, 700), (2, 55, 2**16)]
)
def test_components_match_brute_force(
    spark, no_broadcast, width, percent, group_tokens
):
    texts = generate_near_duplicate_texts()
    components_df = jaccard_components(
        create_docs_df(spark, texts), width, percent, group_tokens
    )
    assert collect_sorted_rows(components_df) == brute_force.find_jaccard_components(
        [*enumerate(texts)], width, percent
    )


def test_deduplicates_by_text_and_doc_id(spark):
    text = generate_text(1, 60)
    rows = [(-5, text), (-5, text), (2, text), (3, "a"), (3, "b")]
    rows += [(None, text), (4, None), (6, None)]
    docs_df = with_conflicting_columns(
        create_df(spark, rows, DOCS_SCHEMA), "row", "component_id", "tokens"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(None, text), (-5, text), (3, "b"), (4, None), (6, None)]
    assert collect_sorted_rows(deduplicated_df.select("doc_id", "text")) == expected


def test_empty_input_has_no_components(spark):
    assert jaccard_components(create_docs_df(spark, [])).count() == 0
