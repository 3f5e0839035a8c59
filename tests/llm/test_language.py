import numpy as np
import pytest
from pyspark.sql import functions as F

from cellmeter.llm import queries
from cellmeter.llm.language import (
    LanguageModel,
    build_codewords,
    identify_language,
    train_language_model,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    column,
    create_docs_df,
    generate_text,
    read_table_columns,
    with_conflicting_columns,
)
from tests.support import create_df

LABELLED_SCHEMA = "text string, lang string"
EXAMPLES = [
    (generate_text(seed, 40, lang), lang)
    for lang in ("aa", "bb", "cc")
    for seed in range(20)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [
        (None, "aa"),
        ("", "zz"),
        ("1 2", "zz"),
        (generate_text(1, 30), None),
    ]
    return train_language_model(
        create_df(spark, EXAMPLES + invalid_examples, LABELLED_SCHEMA)
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = column(
        queries.language_id(spark, sample_dir), "held_out", "lang_pred", "score"
    )
    labels = [
        lang
        for _, lang in read_table_columns(sample_dir, "documents", "doc_id", "lang")
    ]
    is_correct = [
        lang_pred == lang
        for (held_out, lang_pred, _), lang in zip(predictions, labels)
        if held_out
    ]
    assert 0.25 < len(is_correct) / len(labels) < 0.4
    assert np.mean(is_correct) > 0.98
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    result_df = identify_language(
        create_docs_df(spark, [None, "", " ", "12 + 3", "😀"]), model
    )
    assert set(column(result_df, "lang_pred", "score", "ambiguous")) == {
        ("und", 0.0, True)
    }
    assert model.languages == ["aa", "bb", "cc"]


def test_classifies_long_text_without_truncation(spark, model):
    text = f"{generate_text(1, 5_000, 'aa')} {generate_text(2, 100_000, 'bb')}"
    result_df = identify_language(create_docs_df(spark, [text]), model)
    assert column(result_df, "lang_pred", "ambiguous") == [("bb", False)]


def test_unknown_script_is_ambiguous(spark, model):
    prediction = identify_language(
        create_docs_df(spark, ["мы читаем книгу"]), model
    ).first()
    assert prediction.ambiguous and prediction.lang_pred in model.languages


def test_handles_duplicates_null_ids_and_conflicting_columns(spark, model):
    docs_df = create_df(spark, [(None, generate_text(70, 20, "cc"))] * 2, DOCS_SCHEMA)
    result_df = identify_language(
        with_conflicting_columns(docs_df, "score", "lang"), model
    )
    assert (
        column(result_df, "lang_pred", "lang", "odd.name")
        == [("cc", "extra", "extra")] * 2
    )
    assert result_df.filter(F.col("score") > 0.9).count() == 2


def test_handles_empty_input_and_single_language(spark, model):
    docs_df = create_docs_df(spark, ["take"])
    empty_model = train_language_model(create_df(spark, [], LABELLED_SCHEMA))
    monolingual_model = train_language_model(
        create_df(spark, EXAMPLES[:1], LABELLED_SCHEMA)
    )
    assert column(identify_language(docs_df, empty_model), "lang_pred") == ["und"]
    assert column(
        identify_language(docs_df, monolingual_model), "lang_pred", "score"
    ) == [("aa", 1.0)]
    assert identify_language(create_docs_df(spark, []), model).count() == 0


def test_training_sample_is_invariant_to_order_partitioning_and_duplicates(spark):
    baseline_model = train_language_model(
        create_df(spark, EXAMPLES, LABELLED_SCHEMA), rows_per_language=8
    )
    duplicated_df = create_df(
        spark, EXAMPLES[::-1] + EXAMPLES[:1] * 500, LABELLED_SCHEMA
    ).repartition(5)
    assert np.array_equal(
        train_language_model(duplicated_df, rows_per_language=8).weights,
        baseline_model.weights,
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decode_corrects_single_bit_errors(languages):
    codewords = build_codewords(languages)
    decoder = LanguageModel(
        list(range(languages)), codewords, np.ones(codewords.shape), None
    )
    for language, bit in np.ndindex(codewords.shape):
        margins = 3.0 * codewords[language]
        margins[bit] *= -1
        assert decoder.decode(margins)[0] == language


def test_decode_weights_losses_and_selects_first_language_on_tie():
    codewords = np.array([[1, 1], [-1, -1]])
    margins = np.array([2.0, -2.0])
    uniform_model = LanguageModel(["aa", "bb"], codewords, np.ones((2, 2)), None)
    weighted_model = LanguageModel(
        ["aa", "bb"], codewords, np.array([[0.5, 1.5], [0.5, 1.5]]), None
    )
    assert uniform_model.decode(margins) == ("aa", 0.5, 0.0)
    assert weighted_model.decode(margins)[0] == "bb"
