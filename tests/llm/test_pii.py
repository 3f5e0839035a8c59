"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import queries
from cellmeter.llm.boosted_trees import fit_boosted_trees, fit_platt_scaling, sigmoid
from cellmeter.llm.pii import find_pii, redact_pii, train_pii_model
from cellmeter.llm.pii_examples import generate_labelled_examples
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    column,
    create_docs_df,
    read_table_columns,
    with_conflicting_columns,
)
from tests.support import create_df, get_physical_plan

REDACTION_CASES = {
    "😀\ufeff mail jo@example.org\ufeff, é 10.0.0.1": "😀\ufeff mail [EMAIL]\ufeff, é [IP]",
    "ring +1 (202) 555-0143 now": "ring [PHONE] now",
    "her phone is 202-555-0143.": "her phone is [PHONE].",
    "pay with 4111 1111 1111 1111@example.org!": "pay with [CARD]!",
    "my card number 4111 1111 1111 1112 has a typo": "my card number [CARD] has a typo",
    "ask jo.doe [at] example [dot] org today": "ask [EMAIL] today",
    "she was born on 1984-03-12 in town": "she was born on [BIRTHDATE] in town",
    "wire it to DE89 3704 0044 0532 0130 00 please": "wire it to [IBAN] please",
    "use password=made4testing here": "use password=[SECRET] here",
    'set token = "0123456789abcdef0123456789abcdef" first': 'set token = "[SECRET]" first',
}
NON_PII_TEXTS = [
    "your order 4111111111111112 has shipped",
    "published 2019-03-12 at 10:31:05 in version 1.2.999.4",
    "see commit 0123456789abcdef0123456789abcdef01234567 for more",
    "Note: nothing happened in 1990-2010, Version 2.0.",
]


@pytest.fixture(scope="module")
def model(spark):
    return train_pii_model(generate_labelled_examples(spark))


def test_high_confidence_spans_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = [
        *"..  -+@()é😀a019",
        "255",
        "256",
        "0000",
        "1.2.3.4",
        "b@c.d",
        "4111111111111111",
    ]
    texts = [
        text
        for _, text in read_table_columns(sample_dir, "documents", "doc_id", "text")
    ] + EDGE_CASE_TEXTS
    texts += ["".join(rng.choices(fragments, k=80)) for _ in range(500)]
    texts += ["a@b.c_d@e.f", "+000000000000", "0" * 30 + "1.2.3.4"]
    create_docs_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.personal_data(spark, str(tmp_path))
    actual = column(
        result_df, "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"
    )
    for text, (*counts, digest, spans) in zip(texts, actual, strict=True):
        expected = brute_force.find_high_confidence_pii(text)
        serialized_spans, pii_types = [":".join(map(str, span)) for span in expected], [
            s[0] for s in expected
        ]
        assert counts == [
            pii_types.count(pii_type) for pii_type in ("email", "ip", "card", "phone")
        ], text
        assert digest == brute_force.sha256(",".join(serialized_spans)), text
        assert set(serialized_spans) <= set(spans.split(","))
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_redacts_based_on_format_and_context(spark, model):
    unchanged_texts = NON_PII_TEXTS + EDGE_CASE_TEXTS
    redacted_df = redact_pii(
        find_pii(create_docs_df(spark, [*REDACTION_CASES, *unchanged_texts]), model)
    )
    assert column(redacted_df, "text") == [*REDACTION_CASES.values(), *unchanged_texts]


def test_long_runs_and_many_matches_do_not_overflow_stack_or_hang(spark, model):
    long_runs = [
        "a" * 300_000 + " @",
        "1" * 300_000,
        "1 " * 50_000,
        "x=" + "y" * 300_000,
    ]
    texts = [*long_runs, "a@" + "b." * 100_000 + "c", "é a@b.c " * 20_000]
    redacted = column(redact_pii(find_pii(create_docs_df(spark, texts), model)), "text")
    assert redacted == [*long_runs, "[EMAIL]", "é [EMAIL] " * 20_000]


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, "a@b.c")] * 2, DOCS_SCHEMA), "pii", "start", "x"
    )
    assert (
        column(redact_pii(find_pii(docs_df, model)), "text", "x")
        == [("[EMAIL]", "extra")] * 2
    )
    assert find_pii(create_docs_df(spark, []), model).count() == 0
    with pytest.raises(ValueError, match="too few"):
        train_pii_model(generate_labelled_examples(spark, per_case=0))


def test_boosted_trees_learn_interaction_and_spark_margins_match_numpy(spark):
    features = np.random.default_rng(0).integers(0, 4, (400, 3)).astype(float)
    labels = (features[:, 0] > 0) ^ (features[:, 2] > 1)
    trees = fit_boosted_trees(features[:300], labels[:300], trees=20, depth=3)
    assert np.array_equal(trees.margins(features[300:]) > 0, labels[300:])
    features_df = create_df(spark, zip(features.tolist()), "point array<double>")
    margins = [
        row[0] for row in features_df.select(trees.margin(F.col("point"))).collect()
    ]
    assert margins == pytest.approx(trees.margins(features))


def test_platt_scaling_recovers_true_parameters():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    labels = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_platt_scaling(margins, labels) == pytest.approx((0.5, -1), abs=0.06)
