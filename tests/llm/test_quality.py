import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import queries
from cellmeter.llm.columns import with_struct_fields
from cellmeter.llm.quality import evaluate_quality
from cellmeter.llm.robust_covariance import fit_robust_covariance
from cellmeter.llm.text_statistics import text_statistics
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    create_docs_df,
    generate_text,
    read_table_columns,
    with_conflicting_columns,
)
from tests.support import create_df

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, lang string, source string"


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a\n", "b ", "A ", "é😀\t", "<#>", "\r\n", " ", "\x0b"]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        generate_text(1, 200_000),
        "spam " * 50_000,
    ]
    texts += ["".join(rng.choices(fragments, k=size)) for size in range(200)]
    actual = column(
        with_struct_fields(
            create_docs_df(spark, texts), text_statistics(F.col("text"))
        ),
        *COUNT_COLUMNS,
    )
    assert actual == [brute_force.compute_text_statistics(text) for text in texts]


def test_rejects_low_quality_sample_documents_and_keeps_prose(spark, sample_dir):
    texts = [
        text
        for _, text in read_table_columns(sample_dir, "documents", "doc_id", "text")
    ]
    actual = column(
        queries.quality_rules(spark, sample_dir), *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert [row[:5] for row in actual] == [
        brute_force.compute_text_statistics(text) for text in texts
    ]
    for n_words, _, n_symbols, _, n_repeat_words, base_failed, is_kept in actual:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        if base_failed or n_symbols > n_words / 4:
            assert not is_kept
        elif not n_symbols and n_repeat_words < n_words / 10:
            assert is_kept


def test_robust_covariance_handles_20_percent_outliers_and_identical_points(
    spark, no_broadcast
):
    rng = np.random.default_rng(0)
    covariance = np.array([[4, 1.5], [1.5, 1]])
    samples = rng.multivariate_normal([10, -3], covariance, 4000)
    rows = [("clean", point) for point in samples.tolist()] + [
        ("flat", [1.0, 2.0])
    ] * 50
    samples[:800] = rng.normal([0, 10], 1, (800, 2))
    rows += [("spoilt", point) for point in samples.tolist()]
    points_df = create_df(spark, rows, "cohort string, point array<double>")
    estimates = {
        row.cohort: row
        for row in fit_robust_covariance(points_df, [0.01, 0.01]).collect()
    }
    expected_precision = np.linalg.inv(covariance)[np.triu_indices(2)]
    assert estimates["clean"].precision == pytest.approx(expected_precision, rel=0.12)
    assert estimates["spoilt"].precision == pytest.approx(expected_precision, rel=0.45)
    assert estimates["spoilt"].center == pytest.approx([10, -3], abs=0.15)
    assert estimates["flat"].precision == pytest.approx([1e4, 0, 1e4], abs=1e-3)


@pytest.mark.parametrize("partitions", [1, 7])
def test_initial_estimate_uses_medians_regardless_of_partitioning(spark, partitions):
    rows = [("a", [x, -2.0]) for x in (-900.0, 1.0, 2.0, 3.0, 4.0, 5.0, 900.0)]
    points_df = create_df(
        spark, rows, "cohort string, point array<double>"
    ).repartition(partitions)
    (initial_estimate,) = fit_robust_covariance(
        points_df, [1.0, 0.5], max_steps=0
    ).collect()
    assert (initial_estimate.size, initial_estimate.center) == (7, [3, -2])
    assert initial_estimate.precision == pytest.approx(
        [1 / ((4 / 1.349) ** 2 + 1), 0, 4], abs=1e-4
    )


def test_detects_outliers_per_cohort(spark):
    def generate_hashtag_text(seed):
        return generate_text(seed, 100).replace(" ", " #")

    rows = [(generate_text(seed, 100), "aa", "news", True) for seed in range(100)]
    rows += [(generate_hashtag_text(seed), None, None, True) for seed in range(30)]
    rows += [
        (generate_hashtag_text(1), "aa", "news", False),
        (generate_text(1, 100), None, None, False),
    ]
    rows += [
        (generate_hashtag_text(2), "aa", "tiny", False),
        (generate_text(2, 100), "aa", "tiny", True),
    ]
    rows += [(text, "aa", "news", False) for text in EDGE_CASE_TEXTS]
    docs_df = create_df(
        spark, [(n, *row[:3]) for n, row in enumerate(rows)], DOCS_WITH_SOURCE_SCHEMA
    )
    assert column(evaluate_quality(docs_df, min_cohort=20), "kept") == [
        row[3] for row in rows
    ]


def test_handles_small_cohort_duplicates_conflicting_columns_and_empty_input(spark):
    docs_df = create_df(
        spark, [(None, generate_text(1, 60), "aa", None)] * 2, DOCS_WITH_SOURCE_SCHEMA
    )
    conflicting_df = with_conflicting_columns(
        docs_df, "kept", "n_words", "distance", "point", "row", "kind"
    )
    result_df = evaluate_quality(conflicting_df)
    expected = [(60, True, None, "extra", "extra")] * 2
    assert (
        column(result_df, "n_words", "kept", "distance", "point", "odd.name")
        == expected
    )
    assert evaluate_quality(docs_df.limit(0)).count() == 0
