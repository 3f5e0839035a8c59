import random

import pytest

from cellmeter.llm import queries
from cellmeter.llm.license_templates import LicenseTemplate
from cellmeter.llm.licenses import scan_licenses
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
from tests.support import create_df, get_physical_plan

BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")
MIT_GRANT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction"""


def detect_license_labels(spark, texts, **options):
    matches_per_doc = column(
        scan_licenses(create_docs_df(spark, texts), **options), "licenses"
    )
    return [
        sorted({match["label"] for match in matches}) for matches in matches_per_doc
    ]


def test_license_mentions_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    fragments = "GNU general Public LICENSE license apache cc CC by mit MİT é licenses 3".split()
    texts = [
        text
        for _, text in read_table_columns(sample_dir, "documents", "doc_id", "text")
    ] + EDGE_CASE_TEXTS
    texts += [
        "".join(
            rng.choice(fragments) + rng.choice([" ", "-", "_\n", "", " "])
            for _ in range(90)
        )
        for _ in range(100)
    ]
    texts += [
        "cc by",
        "license apache",
        "cc by " * 20_000,
        generate_text(1, 100_000) + " MIT license",
    ]
    create_docs_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = queries.license_scan(spark, str(tmp_path))
    actual = column(result_df, *BASE_COLUMNS, "labels", "score")
    assert [row[:5] for row in actual] == [
        brute_force.find_license_mentions(text) for text in texts
    ]
    for *_, base_labels, labels, score in actual:
        assert set(base_labels.split(",")) - {""} <= set(labels.split(","))
        assert 0 <= score <= 1 and (score > 0) == bool(labels)
    assert not any(
        operator in get_physical_plan(result_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_fuzzy_matching_requires_key_phrases_and_word_order(spark):
    reworded = MIT_GRANT_TEXT.replace(
        "any person", "any natural or legal person"
    ).replace("files", "pages")
    texts = [
        f"{generate_text(1, 30)} {MIT_GRANT_TEXT}",
        reworded,
        MIT_GRANT_TEXT.removeprefix("Permission is "),
        MIT_GRANT_TEXT.replace("free of charge", "for a charge"),
        " ".join(sorted(MIT_GRANT_TEXT.split()))
        + " hereby granted free of charge without restriction",
    ]
    assert detect_license_labels(spark, texts) == [["mit-expat"]] * 3 + [[], []]


def test_supports_custom_templates(spark):
    templates = [
        LicenseTemplate("kelp", "Kelp Licence"),
        LicenseTemplate("tied", "kelp licence"),
    ]
    texts = ["the KELP licence", "the \N{KELVIN SIGN}elp licence"]
    assert detect_license_labels(spark, texts, templates=templates) == [
        ["kelp", "tied"],
        [],
    ]
    with pytest.raises(ValueError, match="ASCII"):
        scan_licenses(create_docs_df(spark, []), [LicenseTemplate("accent", "déjà vu")])


def test_handles_duplicates_null_ids_conflicting_columns_and_empty_input(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, [(None, "a MIT license")] * 2, DOCS_SCHEMA), "n_words", "word"
    )
    expected_match = {"start": 1, "label": "mit", "score": 1.0}
    assert (
        column(scan_licenses(docs_df), "n_words", "licenses", "word")
        == [(3, [expected_match], "extra")] * 2
    )
    assert scan_licenses(create_docs_df(spark, [])).count() == 0
