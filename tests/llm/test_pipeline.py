import pytest

import corpus_pipeline
from cellmeter.llm import tables
from cellmeter.llm.bpe import decode_ids
from cellmeter.llm.stages import stage_table
from tests.llm.corpus import (
    FULL_DOCS_SCHEMA,
    column,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df

BENCHMARK_QUESTION = generate_text("question", 15)
CLEAN_TEXTS = [
    generate_text(seed, 80, lang) for lang in ("aa", "bb") for seed in range(8)
]


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write the input tables. IDs start at 1 for clean documents and 100 for stage-specific cases."""
    rows = [
        (n, text, "aa" if n <= 8 else "bb") for n, text in enumerate(CLEAN_TEXTS, 1)
    ]
    rows += [
        rows[0],
        (100, None, "aa"),
        (101, "", None),
        (102, "1 + 2", "bb"),
        (103, replace_random_words(CLEAN_TEXTS[1], 1, 0), "aa"),
        (104, f"{generate_text(104, 50)} {BENCHMARK_QUESTION}", "aa"),
        (105, f"{generate_text(105, 50)} made.up@example.org", "aa"),
        (106, generate_text(106, 50_000, "bb"), None),
        (None, generate_text(107, 50), "aa"),
    ]
    docs_df = create_df(
        spark, [(*row, None, len(row[1] or "")) for row in rows], FULL_DOCS_SCHEMA
    )
    docs_df = with_conflicting_columns(
        docs_df, "score", "row", "contaminated", "pii", "n_tokens"
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    items_df = create_df(spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string")
    items_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_affects_only_targeted_documents(spark, data_dir):
    docs_df = input_df = tables.read_documents(spark, data_dir)
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        previous_df = docs_df
        docs_df = stage_table(stage(spark, docs_df, data_dir), name)
        dropped_ids[name] = set(column(previous_df, "doc_id")) - set(
            column(docs_df, "doc_id")
        )
        assert docs_df.dtypes == input_df.dtypes
    assert [*dropped_ids.values()] == [{100, 101, 102}, {103}, {104}, set()]
    redacted_text = f"{generate_text(105, 50)} [EMAIL]"
    long_text = generate_text(106, 50_000, "bb")
    texts = [generate_text(107, 50), *CLEAN_TEXTS, redacted_text, long_text]
    expected = [(text, len(text), "extra") for text in texts]
    assert column(docs_df, "text", "n_chars", "score") == expected
    assert column(docs_df, "lang")[-1] == "bb"

    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, data_dir)
    decoded_df = decode_ids(encoded_df, tables.load_multilingual_tokenizer())
    assert column(decoded_df, "decoded") == [text.encode() for text in texts]


def test_language_filter_keeps_texts_with_letters_when_corpus_is_unlabelled(spark):
    docs_df = create_df(
        spark, [(1, "take", None, None, 4), (2, "1", None, None, 1)], FULL_DOCS_SCHEMA
    )
    assert column(
        corpus_pipeline.filter_identified_languages(spark, docs_df, ""), "doc_id"
    ) == [1]


def test_empty_input_passes_through_all_stages(spark, tmp_path):
    create_df(spark, [], FULL_DOCS_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_df(spark, [], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
    ]
    assert result_df.count() == 0
