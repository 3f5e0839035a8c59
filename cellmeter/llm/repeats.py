"""Exact substring deduplication of a corpus using per-shard suffix arrays.

A window is a substring of the minimum match length. Its anchor is the minimum hash of its own
substrings (a minimizer).

1. Discard windows with a unique anchor, since they cannot have duplicates. Partition the remaining
   regions into size-bounded shards so that duplicates tend to be co-located.
2. Find duplicate windows within each shard using its suffix array and LCP array.
3. Merge windows whose anchor occurs in multiple shards using binary search.

Hashes are only used for partitioning; windows are always compared by their bytes.
"""

import math
import uuid
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.columns import SPANS_SCHEMA, remove_spans, merge_spans, span
from cellmeter.llm.repeat_shards import (
    SHARD_RESULTS_SCHEMA,
    RANGES_SCHEMA,
    SEGMENTS_SCHEMA,
    iter_anchored_segments,
    merge_shards,
    search_shard,
)
from cellmeter.llm.stages import stage_table, total, filter_duplicate_key_rows
from cellmeter.operators.skew import skew_aware_join

_REGIONS_PER_SHARD = 8


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove all duplicate substrings of at least `min_bytes` UTF-8 bytes from `text`.

    Every occurrence is removed, including overlapping ones and those within a single document.
    Matches never cross document boundaries. All rows are returned with `repeated_spans` (the
    maximal removed byte ranges) and `kept_bytes` (binary, because a range may end mid-character).
    Existing columns with those names are overwritten.

    Null text is treated as empty. Each row is a separate document regardless of `doc_id`, so
    identical rows count as duplicates of each other. `shard_bytes` bounds per-task memory, even
    for very long texts, and does not affect the result.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_key = F.unhex(
        F.md5(F.concat(F.to_json(F.struct("doc_id")).cast("binary"), text_bytes))
    )
    texts = docs.select(doc_key.alias("doc"), text_bytes.alias("data"))

    regions = _find_candidate_regions(texts, min_bytes, shard_bytes)
    shard_results = stage_table(_search_shards(texts, regions, min_bytes), "findings")
    local_matches = shard_results.filter(F.col("anchor").isNull()).select(
        "doc", "start", "end"
    )
    cross_shard_matches = _merge_shards(
        shard_results.filter(F.col("anchor").isNotNull()), min_bytes, shard_bytes // 4
    )
    merged_spans = merge_spans(
        F.collect_list(span(F.col("start"), F.col("end") + min_bytes - 1))
    )
    spans = stage_table(
        local_matches.union(cross_shard_matches)
        .groupBy("doc")
        .agg(merged_spans.alias("spans")),
        "spans",
    )

    match_col = f"found_{uuid.uuid4().hex}"
    spans_by_doc = spans.select(F.struct("*").alias(match_col))
    joined = docs.join(spans_by_doc, doc_key == F.col(match_col).doc, "left")
    removed_spans = F.coalesce(F.col(match_col).spans, F.array().cast(SPANS_SCHEMA))
    output_cols = {
        "repeated_spans": removed_spans,
        "kept_bytes": remove_spans(F.col("text"), removed_spans),
    }
    return joined.withColumns(output_cols).drop(match_col)


def _find_candidate_regions(
    texts: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return (shard, doc, start, end, anchors) for runs of windows with non-unique anchors.

    Regions with the same minimum anchor share a shard, except that hot anchors are salted.
    """
    max_region_size = max(shard_bytes // _REGIONS_PER_SHARD, 1)
    chunk_starts = F.sequence(
        F.lit(0).cast("long"), F.length("data"), F.lit(max_region_size)
    )
    chunks = texts.withColumn("start", F.explode(chunk_starts)).withColumn(
        "data", F.substring("data", F.col("start") + 1, max_region_size + window - 1)
    )
    segment_chunks = partial(iter_anchored_segments, window=window)
    segments = stage_table(
        chunks.mapInArrow(segment_chunks, SEGMENTS_SCHEMA), "segments"
    )

    doc_window = Window.partitionBy("doc").orderBy("start")
    continues_region = (F.lag("end").over(doc_window) >= F.col("start")) & (
        F.col("start") % max_region_size != 0
    )
    regions = stage_table(
        filter_duplicate_key_rows(segments, "anchor")
        .withColumn("opening", F.when(continues_region, None).otherwise(F.col("start")))
        .withColumn("start", F.max("opening").over(doc_window))
        .groupBy("doc", "start")
        .agg(
            F.max("end").alias("end"),
            F.collect_set("anchor").alias("anchors"),
            F.min_by("occurrences", "anchor").alias("copies"),
        ),
        "regions",
    )
    region_size = F.col("end") - F.col("start") + window - 1
    salt = F.pmod(
        F.xxhash64("doc", "start"),
        F.ceil(F.col("copies") * region_size * 2 / shard_bytes),
    )
    shard_id = _hash_bucket(
        total(regions, region_size) / shard_bytes, F.array_min("anchors"), salt
    )
    return regions.withColumn("shard", shard_id)


def _search_shards(texts: DataFrame, regions: DataFrame, window: int) -> DataFrame:
    region_data = F.substring(
        "data", F.col("start") + 1, F.expr("end - start") + window - 1
    )
    regions_with_data = (
        regions.drop("anchors").join(texts, "doc").withColumn("data", region_data)
    )
    single_shard_anchors = (
        regions.select("shard", F.explode("anchors").alias("anchor"))
        .groupBy("anchor")
        .agg(F.min("shard").alias("first"), F.max("shard").alias("last"))
        .filter(F.col("first") == F.col("last"))
        .select(F.col("first").alias("shard"), "anchor")
    )
    return (
        regions_with_data.select("shard", "doc", "start", "data")
        .groupBy("shard")
        .cogroup(single_shard_anchors.groupBy("shard"))
        .applyInArrow(
            lambda rows, anchors: search_shard(rows, anchors, window),
            SHARD_RESULTS_SCHEMA,
        )
    )


def _merge_shards(segments: DataFrame, window: int, windows_per_task: int) -> DataFrame:
    """Merge segments across shards by anchor, splitting anchors that have too many windows."""
    num_windows = F.col("end") - F.col("start")
    num_splits = F.ceil(F.sum(num_windows) * 2 / windows_per_task).alias("splits")
    hot_anchors = stage_table(
        segments.groupBy("anchor").agg(num_splits).filter("splits > 1"), "crowded"
    )
    task_id = _hash_bucket(
        total(segments, num_windows) / windows_per_task, F.col("anchor"), F.col("split")
    )
    return (
        skew_aware_join(segments, hot_anchors, "anchor", "left")
        .fillna({"splits": 1})
        .withColumn(
            "split", F.explode(F.sequence(F.lit(0).cast("long"), F.col("splits") - 1))
        )
        .withColumn("task", task_id)
        .groupBy("task")
        .applyInArrow(lambda rows: merge_shards(rows, window), RANGES_SCHEMA)
    )


def _hash_bucket(num_buckets: float, *keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(max(math.ceil(num_buckets), 1)))
