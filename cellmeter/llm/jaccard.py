"""An exact Jaccard self-join on word shingles using a token-group matrix (LES3, Li et al.).

A token is a hashed shingle. The join proceeds in four steps:

1. Prune documents with too many exclusive tokens to match anything, and deduplicate identical sets
   to one representative. The remaining members keep only tokens shared with another member.
2. Partition similar members into groups and store the union of each group's tokens.
3. Use the token-group matrix to find groups that share a rare token. For a query Q and such a group
   with union U, |Q ∩ U| is an upper bound on the intersection of Q with any member.
4. Compare member by member only in groups whose upper bound reaches the threshold.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.arrays import iter_bounded_slices, lengths_to_offsets
from cellmeter.llm.shingles import CHUNK_BYTES, count_exclusive_shingles, shingle_sets
from cellmeter.llm.stages import stage_table, total, filter_duplicate_key_rows
from cellmeter.operators.graph import connected_components
from cellmeter.operators.skew import skew_aware_join

_FREQUENCY_CLASS_BASE = 8.0
_MEMBER_COLUMNS = ("doc_id", "n_shingles", "tokens")


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold_pct: int = 80,
    tokens_per_group: int = 2**16,
) -> DataFrame:
    """Cluster near-duplicate documents and return (doc_id, n_shingles, component_id).

    Each document is represented by its distinct shingles of `width` words, split on ASCII
    whitespace with A-Z lower-cased; a shorter text is one shingle. Shingles are compared by 64-bit
    hash. Two documents share an edge if their Jaccard similarity is at least `threshold_pct`
    percent, and `component_id` is the smallest integer `doc_id` in the connected component.

    A text that is null or has no words has an empty set and matches nothing. Rows with the same
    `doc_id` count as one document with their maximum text. Rows with a null id are dropped, and
    other columns are ignored. `tokens_per_group` controls group size and never changes the result.
    """
    sets = stage_table(_build_candidate_sets(docs, width, threshold_pct), "sets")
    candidates = sets.filter(F.col("fingerprint").isNotNull())
    representatives = candidates.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id")
    )
    members = stage_table(
        _assign_anchors(
            candidates.join(representatives, "doc_id", "semi"), threshold_pct
        ),
        "members",
    )
    components = connected_components(
        _find_similarity_edges(members, threshold_pct, tokens_per_group)
    )

    fingerprints = candidates.select("doc_id", "fingerprint")
    component_ids = stage_table(
        _assign_component_ids(fingerprints, components.toDF("doc_id", "component")),
        "classes",
    )
    labelled = skew_aware_join(fingerprints, component_ids, "fingerprint")
    return sets.join(labelled, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Deduplicate `docs`, keeping the smallest id in each component of `jaccard_components`.

    If several rows share that id, one with the maximum text is kept. All null-id rows are kept.
    """
    components = jaccard_components(docs, width, threshold_pct)
    representative_ids = components.filter(
        F.col("doc_id") == F.col("component_id")
    ).select("doc_id")
    representatives = docs.join(representative_ids, "doc_id", "semi").select(
        "doc_id", "text", F.struct("*").alias("row")
    )
    deduped = representatives.groupBy("doc_id").agg(
        F.max_by("row", F.struct("text")).alias("row")
    )
    return docs.filter(F.col("doc_id").isNull()).unionByName(deduped.select("row.*"))


def _assign_component_ids(fingerprints: DataFrame, components: DataFrame) -> DataFrame:
    """Return (fingerprint, component_id): the smallest id among identical or connected sets."""
    min_ids = components.groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return (
        fingerprints.join(
            skew_aware_join(components, min_ids, "component"), "doc_id", "left"
        )
        .groupBy("fingerprint")
        .agg(F.min(F.least("doc_id", "smallest")).alias("component_id"))
    )


def _build_candidate_sets(docs: DataFrame, width: int, threshold_pct: int) -> DataFrame:
    """Return each document's set size, plus tokens and fingerprint if it shares enough tokens."""
    typed_docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    texts = (
        typed_docs.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"))
    )
    exclusive_counts = count_exclusive_shingles(
        texts, width, total(typed_docs, F.octet_length("text"))
    )

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_bounded_slices(batch["text"], CHUNK_BYTES):
                yield _compute_set_fingerprints(batch[row_slice], width, threshold_pct)

    schema = "doc_id long, n_shingles long, tokens array<long>, fingerprint binary"
    return texts.join(exclusive_counts, "doc_id", "left").mapInArrow(
        fingerprint_batches, schema
    )


def _compute_set_fingerprints(
    batch: pa.RecordBatch, width: int, threshold_pct: int
) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], width)
    sizes = np.array([*map(len, sets)])
    n_shared = sizes - batch["n_private"].fill_null(0).to_numpy()
    is_candidate = (sizes > 0) & (100 * n_shared >= threshold_pct * sizes)
    candidate_sets = [
        tokens if keep else None
        for tokens, keep in zip(sets, is_candidate, strict=True)
    ]
    digests = [
        None if tokens is None else xxhash.xxh128_digest(tokens)
        for tokens in candidate_sets
    ]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "tokens": pa.array(candidate_sets, pa.list_(pa.int64())),
            "fingerprint": pa.array(digests, pa.binary()),
        }
    )


def _assign_anchors(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the sets that share enough tokens, with their `rare` tokens and grouping `anchor`.

    Prefix filtering: two matching sets have a token in common among the rarest
    100 - `threshold_pct` percent of each, plus one. The anchor is the smallest token in the same
    frequency class as the last prefix token, so neither document-specific edits nor common
    boilerplate lines determine a set's group.
    """
    postings = filter_duplicate_key_rows(
        sets.select("doc_id", F.explode("tokens").alias("token")), "token"
    )
    tokens_by_frequency = F.sort_array(F.collect_list(F.struct("occurrences", "token")))
    shared_tokens = postings.groupBy("doc_id").agg(tokens_by_frequency.alias("shared"))
    min_overlap = F.expr(f"({threshold_pct} * n_shingles + 99) div 100")

    def frequency_class(entry: Column) -> Column:
        return F.floor(F.log(_FREQUENCY_CLASS_BASE, entry["occurrences"]))

    anchor_candidates = F.filter(
        "shared", lambda entry: frequency_class(entry) == F.col("anchor_class")
    )
    total_occurrences = F.aggregate(
        "shared.occurrences", F.lit(0.0), lambda acc, n: acc + n
    )
    return (
        shared_tokens.join(sets.select("doc_id", "n_shingles"), "doc_id")
        .withColumn("n_rare", (F.size("shared") - min_overlap + 1).cast("int"))
        .filter(F.col("n_rare") > 0)
        .withColumn(
            "anchor_class", frequency_class(F.element_at("shared", F.col("n_rare")))
        )
        .select(
            "doc_id",
            "n_shingles",
            F.sort_array("shared.token").alias("tokens"),
            F.slice("shared.token", 1, F.col("n_rare")).alias("rare"),
            F.array_min(anchor_candidates["token"]).alias("anchor"),
            (total_occurrences / F.col("n_shingles")).alias("typicality"),
        )
    )


def _find_similarity_edges(
    members: DataFrame, threshold_pct: int, tokens_per_group: int
) -> DataFrame:
    """Return edges that yield the same connected components as the full similarity graph."""
    neighbours = stage_table(_find_neighbouring_anchors(members), "neighbours")
    hubs = stage_table(
        _assign_hubs(members, neighbours, threshold_pct, tokens_per_group), "hubs"
    )
    family_members = members.join(hubs, "doc_id", "left").withColumn(
        "family", F.struct("anchor", "hub")
    )
    n_groups = F.ceil(F.sum(F.size("tokens")) / tokens_per_group).alias("n_groups")
    families = stage_table(family_members.groupBy("family").agg(n_groups), "families")
    groups = stage_table(_split_into_groups(family_members, families), "groups")

    queries = groups.select(
        F.col("group").alias("asking"), F.col("members").alias("queries")
    )
    group_pairs = (
        _find_candidate_group_pairs(neighbours, families)
        .join(queries, "asking")
        .join(groups, "group")
    )

    def search_group_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = (
                [cell.values for cell in row]
                for row in zip(*batch.columns, strict=True)
            )
            edges = [
                edge for row in rows for edge in _search_group(*row, threshold_pct)
            ]
            sources, targets = np.array(edges, np.int64).reshape(-1, 2).T
            yield pa.record_batch({"source": sources, "target": targets})

    search_inputs = group_pairs.select("queries", "members", "union")
    return search_inputs.mapInArrow(
        search_group_pairs, "source long, target long"
    ).union(hubs)


def _find_neighbouring_anchors(members: DataFrame) -> DataFrame:
    """Return (anchor, other) pairs that share a token-group matrix column, including self-pairs.

    A frequent token cannot produce a large column: sets for which it is rare have anchors at least
    as frequent, and there are few such anchors.
    """
    anchors_by_token = (
        members.select("anchor", F.explode("rare").alias("token"))
        .groupBy("token")
        .agg(F.sort_array(F.collect_set("anchor")).alias("anchors"))
    )
    anchor_sets = (
        anchors_by_token.select("anchors")
        .distinct()
        .withColumn("anchor", F.explode("anchors"))
    )
    return anchor_sets.select("anchor", F.explode("anchors").alias("other")).distinct()


def _assign_hubs(
    members: DataFrame, neighbours: DataFrame, threshold_pct: int, tokens_per_group: int
) -> DataFrame:
    """Return (doc_id, hub), mapping members of skewed anchors to their lowest-id matching leader.

    A leader is the member of a skewed anchor with the highest `typicality`. Members with the same
    hub are already connected and are never compared, so the cost of a large cluster of
    near-duplicates is linear in its size.
    """
    leader = F.max_by(
        F.struct(*_MEMBER_COLUMNS), F.struct("typicality", "doc_id")
    ).alias("leader")
    anchor_stats = members.groupBy("anchor").agg(
        leader, F.sum(F.size("tokens")).alias("load")
    )
    skewed_anchors = stage_table(
        anchor_stats.filter(F.col("load") > tokens_per_group).drop("load"), "leaders"
    )
    leaders = skewed_anchors.toDF("other", "leader")
    candidate_leaders = neighbours.join(skewed_anchors, "anchor", "semi").join(
        leaders, "other"
    )
    overlap = F.size(F.array_intersect("tokens", "leader.tokens")).cast("long")
    combined_size = F.col("n_shingles") + F.col("leader.n_shingles")
    return (
        skew_aware_join(members, stage_table(candidate_leaders, "nearby"), "anchor")
        .filter((100 + threshold_pct) * overlap >= threshold_pct * combined_size)
        .groupBy("doc_id")
        .agg(F.min("leader.doc_id").alias("hub"))
    )


def _split_into_groups(members: DataFrame, families: DataFrame) -> DataFrame:
    """Hash-partition each (anchor, hub) family into groups and compute each group's token union."""
    bucket = F.pmod(F.xxhash64("doc_id"), "n_groups").alias("number")
    return (
        skew_aware_join(members.select("family", *_MEMBER_COLUMNS), families, "family")
        .groupBy(F.struct("family", bucket).alias("group"))
        .agg(F.collect_list(F.struct(*_MEMBER_COLUMNS)).alias("members"))
        .withColumn(
            "union", F.sort_array(F.array_distinct(F.flatten("members.tokens")))
        )
    )


def _find_candidate_group_pairs(
    neighbours: DataFrame, families: DataFrame
) -> DataFrame:
    """Return each unordered group pair (asking, group) that may contain an edge still needed."""
    first = families.select("family.anchor", F.struct("*").alias("first"))
    second = families.select(
        F.col("family.anchor").alias("other"), F.struct("*").alias("second")
    )
    same_hub = F.coalesce(
        F.col("first.family.hub") == F.col("second.family.hub"), F.lit(False)
    )

    def explode_group_keys(side: str) -> Column:
        buckets = F.sequence(F.lit(0).cast("long"), F.col(f"{side}.n_groups") - 1)
        family = F.col(f"{side}.family").alias("family")
        return F.explode(
            F.transform(buckets, lambda n: F.struct(family, n.alias("number")))
        )

    return (
        neighbours.filter(F.col("anchor") <= F.col("other"))
        .join(first, "anchor")
        .join(second, "other")
        .filter(~same_hub)
        .withColumn("asking", explode_group_keys("first"))
        .select("asking", explode_group_keys("second").alias("group"))
        .filter(F.col("asking") <= F.col("group"))
    )


class _TokenSets(NamedTuple):
    doc_ids: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    offsets: np.ndarray


def _to_token_sets(members: pa.StructArray) -> _TokenSets:
    doc_ids, sizes, tokens = members.flatten()
    offsets = lengths_to_offsets(tokens.value_lengths().to_numpy())
    return _TokenSets(
        doc_ids.to_numpy(), sizes.to_numpy(), tokens.flatten().to_numpy(), offsets
    )


def _search_group(
    query_group: pa.StructArray,
    target_group: pa.StructArray,
    union: pa.Array,
    threshold_pct: int,
) -> Iterator[tuple[int, int]]:
    """Prune queries by overlap with the group's token union, then compare the rest to its members.

    For each query, yield one edge per matching component, where a component is a set of members
    already connected by earlier queries.
    """
    queries = _to_token_sets(query_group)
    union_tokens = union.to_numpy()
    query_positions = np.searchsorted(union_tokens, queries.tokens)
    in_union = union_tokens.take(query_positions, mode="clip") == queries.tokens
    upper_bounds = np.diff(lengths_to_offsets(in_union)[queries.offsets])
    candidate_queries = np.flatnonzero(
        100 * upper_bounds >= threshold_pct * queries.sizes
    )
    if not len(candidate_queries):
        return
    members = _to_token_sets(target_group)
    member_positions = np.searchsorted(union_tokens, members.tokens)
    component_ids = members.doc_ids.copy()
    for query in candidate_queries:
        token_slice = slice(*queries.offsets[query : query + 2])
        in_query = np.zeros(len(union_tokens), np.int32)
        in_query[query_positions[token_slice][in_union[token_slice]]] = 1
        overlap = np.add.reduceat(
            in_query[member_positions], members.offsets[:-1], dtype=np.int64
        )
        is_match = 100 * overlap >= threshold_pct * (
            queries.sizes[query] + members.sizes - overlap
        )
        matched_components = np.unique(component_ids[is_match])
        yield from ((queries.doc_ids[query], doc_id) for doc_id in matched_components)
        if len(matched_components) > 1:
            component_ids[np.isin(component_ids, matched_components)] = (
                matched_components[0]
            )
