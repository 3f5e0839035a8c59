"""Queries that run each operator on a full table in a data directory, one result per input row.

Texts, spans and token IDs are reported as counts and digests to make runs easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellmeter.llm import tables
from cellmeter.llm.bpe import encode_texts
from cellmeter.llm.decontamination import find_contamination
from cellmeter.llm.html_text import extract_main_text
from cellmeter.llm.jaccard import jaccard_components
from cellmeter.llm.language import identify_language, train_language_model
from cellmeter.llm.license_templates import FAMILY_NAMES
from cellmeter.llm.licenses import scan_licenses
from cellmeter.llm.pii import find_pii, train_pii_model
from cellmeter.llm.pii_examples import generate_labelled_examples
from cellmeter.llm.quality import evaluate_quality
from cellmeter.llm.repeats import remove_duplicate_substrings


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, holding a third of them out from training."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = tables.read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions_df = identify_language(
        docs, train_language_model(docs.filter(~F.col("held_out")))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licenses in each document; the base columns cover only the four family names."""
    family_labels = [template.label for template in FAMILY_NAMES]
    family_matches = F.filter(
        "licenses", lambda match: match["label"].isin(family_labels)
    )
    return scan_licenses(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(family_matches).cast("long").alias("n_base"),
        F.array_min(family_matches["start"]).alias("first_word"),
        F.array_max(family_matches["start"]).alias("last_word"),
        _join_distinct_labels(family_matches["label"]).alias("base_labels"),
        _join_distinct_labels(F.col("licenses.label")).alias("labels"),
        F.coalesce(F.array_max("licenses.score"), F.lit(0.0)).alias("score"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted_df = extract_main_text(tables.read_pages(spark, data_dir))
    return extracted_df.select("page_id", "url", "text", n_chars)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return jaccard_components(tables.read_documents(spark, data_dir))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document; the counts and digest cover only `certain` spans."""
    pii_df = find_pii(
        tables.read_documents(spark, data_dir),
        train_pii_model(generate_labelled_examples(spark)),
    )
    certain_spans = F.filter("pii", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter(certain_spans, lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return pii_df.select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        F.sha2(serialize_spans(certain_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("pii")).alias("spans"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filters."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    quality_df = evaluate_quality(tables.read_documents(spark, data_dir))
    return quality_df.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of 200+ bytes and hash the remainder."""
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return remove_duplicate_substrings(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("repeated_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark 10-grams and summarize the matched items."""
    docs = tables.read_documents(spark, data_dir)
    benchmark_df = tables.read_benchmark(spark, data_dir)
    return find_contamination(docs, benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def byte_bpe(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    docs = tables.read_documents(spark, data_dir)
    tokenizer = tables.load_multilingual_tokenizer(tokenizer_dir)
    return encode_texts(docs, tokenizer, packed=True, with_decoded=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _join_distinct_labels(labels: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",")
