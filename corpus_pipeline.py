"""Corpus pipeline: language ID, deduplication, decontamination, PII redaction and tokenization.

Each stage is a function of (spark, docs, sf_dir) that processes the previous stage's output.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import tables
from cellmeter.llm.bpe import encode_texts
from cellmeter.llm.decontamination import find_contamination
from cellmeter.llm.jaccard import drop_near_duplicates
from cellmeter.llm.language import identify_language, train_language_model
from cellmeter.llm.pii import find_pii, redact_pii, train_pii_model
from cellmeter.llm.pii_examples import generate_labelled_examples
from cellmeter.llm.stages import stage_table

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def filter_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with null text, no letters or an ambiguous language, and impute null `lang`.

    The model is trained on the documents' own labels; if there are none, all texts containing a
    letter are kept. Texts are scored without truncation, and duplicate rows are preserved.
    """
    _set_default_arrow_batch_size(spark)
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    predictions = identify_language(_pack_row_into_struct(docs), model)
    row = F.col("row").withField("lang", F.coalesce("row.lang", "lang_pred"))
    return (
        predictions.filter(~F.col("ambiguous")).select(row.alias("row")).select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest `doc_id` in each group.

    Null and empty texts never match and are always kept, as are rows with a null ID.
    """
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def drop_contaminated_docs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote a benchmark item anywhere, since they may also contain its answer.

    Null and empty texts are kept. If the benchmark is empty, nothing is dropped.
    """
    _set_default_arrow_batch_size(spark)
    flagged_docs = find_contamination(
        _pack_row_into_struct(docs), tables.read_benchmark(spark, sf_dir)
    )
    return flagged_docs.filter(~F.col("contaminated")).select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`; rows without PII are unchanged."""
    redacted_docs = redact_pii(
        find_pii(
            _pack_row_into_struct(docs),
            train_pii_model(generate_labelled_examples(spark)),
        )
    )
    redacted_row = F.col("row").withField("text", F.col("text"))
    redacted_row = redacted_row.withField(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
    row = F.when(F.size("pii") > 0, redacted_row).otherwise(F.col("row"))
    return redacted_docs.select(F.inline(F.array(row)))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace `text` with `token_ids` and `n_tokens`; null and empty texts produce no tokens."""
    _set_default_arrow_batch_size(spark)
    return encode_texts(docs, tables.load_multilingual_tokenizer()).drop("text")


STAGES = [
    ("language_id", filter_identified_languages),
    ("jaccard_join", keep_one_of_near_copies),
    ("decontamination", drop_contaminated_docs),
    ("pii", redact_personal_data),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each to shared scratch storage."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name)
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    The operators process chunks of that size anyway; larger batches only use more off-heap memory.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "2800k")


def _pack_row_into_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and the full row as a struct, to avoid collisions with operator-added columns."""
    return docs.select("text", F.struct("*").alias("row"))
