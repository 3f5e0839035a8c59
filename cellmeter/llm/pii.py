"""PII detection and redaction using candidate generators and boosted trees.

High-recall generators produce overlapping candidate spans. The trees score each span on its format
and context, and a calibrated threshold per PII kind selects the spans to redact. This all runs as
one per-row expression of built-in functions, so the corpus is read once with no shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.boosted_trees import (
    BoostedTrees,
    fit_boosted_trees,
    fit_platt_scaling,
    sigmoid,
)
from cellmeter.llm.columns import (
    with_struct_fields,
    nested_literal,
    let,
    exclusive_scan,
)
from cellmeter.llm.pii_candidates import KINDS, find_pii_candidates

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling parameters and a probability threshold per PII kind."""

    trees: BoostedTrees
    slope: float
    offset: float
    thresholds: dict[str, float]

    def probability(self, features: Column) -> Column:
        """Return the calibrated probability that a candidate is PII."""
        return 1 / (1 + F.exp(-self.slope * self.trees.margin(features) - self.offset))


def train_pii_model(
    labelled_df: DataFrame, max_candidates: int = 50_000, precision: float = 0.97
) -> PiiModel:
    """Train a model on rows of `text` and `spans`, an array of (kind, start, end) in code points.

    Up to `max_candidates` candidates are sampled by hash. Two thirds are used to fit the trees. The
    rest are held out for calibration and to raise each kind's threshold from 0.5 until it reaches
    the target `precision`.
    """
    matches_label = F.expr(
        """exists(spans, span -> span.kind = found.kind AND found.end - found.start
            < 2 * (least(span.end, found.end) - greatest(span.start, found.start)))"""
    )
    rows = (
        labelled_df.select(
            "text",
            "spans",
            F.explode(find_pii_candidates(F.col("text"))).alias("found"),
        )
        .select(
            F.xxhash64("text", "found").alias("draw"),
            "found.kind",
            "found.features",
            F.coalesce(matches_label, F.lit(False)),
            F.pmod(F.xxhash64("text"), F.lit(3)) == 0,
        )
        .orderBy("draw")
        .take(max_candidates)
    )
    if all(held_out for *_, held_out in rows):
        raise ValueError("the labelled texts have too few candidates to learn from")
    _, kinds, features, labels, held_out = map(np.array, zip(*rows, strict=True))
    trees = fit_boosted_trees(features[~held_out], labels[~held_out])
    kinds, margins, labels = (
        kinds[held_out],
        trees.margins(features[held_out]),
        labels[held_out],
    )
    slope, offset = fit_platt_scaling(margins, labels)
    scores = sigmoid(slope * margins + offset)
    thresholds = {
        kind: _select_threshold(scores[kinds == kind], labels[kinds == kind], precision)
        for kind in KINDS
    }
    return PiiModel(trees, slope, offset, thresholds)


def find_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add `pii`, an array of (kind, start, end, certain, probability).

    Spans are half-open code point ranges in the full `text`, sorted by start and then in `KINDS`
    order. `certain` marks well-formed emails, IPv4 addresses, Luhn-valid card numbers and
    international phone numbers; these are always included, even if they overlap. Other spans are
    included if the model accepts them and they are not nested in another span.

    Null or empty text has no spans. All rows are preserved, including duplicates. An existing `pii`
    column is overwritten.
    """
    thresholds = nested_literal(model.thresholds, "map<string, double>")

    def score_candidate(candidate: Column) -> Column:
        probability = model.probability(candidate["features"]).alias("probability")
        field_names = ("kind", "start", "end", "certain")
        return F.struct(
            *(candidate[name].alias(name) for name in field_names), probability
        )

    def is_pii(span: Column) -> Column:
        return span["certain"] | (span["probability"] >= thresholds[span["kind"]])

    def get_sort_keys(span: Column) -> list[Column]:
        return [span["start"], F.array_position(F.lit(list(KINDS)), span["kind"])]

    pii_spans = F.filter(
        F.transform(find_pii_candidates(F.col("text")), score_candidate), is_pii
    )
    return with_struct_fields(
        docs,
        F.struct(_sort_by(_drop_nested_spans(pii_spans), get_sort_keys).alias("pii")),
    )


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace the `pii` spans in `text` with placeholders such as `[EMAIL]`.

    Overlapping spans share the first span's placeholder. Text without PII is unchanged.
    """

    def redact_spans(spans: Column, utf32_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            # Decoding strips one leading byte order mark, so prepend one to preserve the text's own.
            slice_bytes = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")

        def redact_segment(span: Column, prev_end: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(decode_slice(prev_end, span["start"]), placeholder),
            )

        suffix = decode_slice(
            F.array_max(spans["end"]), F.shiftright(F.length(utf32_bytes), 2)
        )
        segments = F.zip_with(spans, _max_preceding_end(spans), redact_segment)
        return F.concat(F.array_join(segments, ""), suffix)

    # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
    utf32_text = F.encode(F.make_valid_utf8("text"), "UTF-32")
    redacted_text = let(
        _sort_by_start_longest_first(F.col("pii")),
        lambda spans: let(utf32_text, lambda encoded: redact_spans(spans, encoded)),
    )
    return docs.withColumn(
        "text", F.when(F.size("pii") > 0, redacted_text).otherwise(F.col("text"))
    )


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in (0.5, *np.unique(scores[scores > 0.5])):
        if labels[scores >= threshold].sum() >= precision * (scores >= threshold).sum():
            return float(threshold)
    return 1.0


def _drop_nested_spans(spans: Column) -> Column:
    def null_if_nested(span: Column, prev_end: Column) -> Column:
        return F.when(span["certain"] | (span["end"] > prev_end), span)

    def drop_nested(sorted_spans: Column) -> Column:
        return F.array_compact(
            F.zip_with(sorted_spans, _max_preceding_end(sorted_spans), null_if_nested)
        )

    return let(_sort_by_start_longest_first(spans), drop_nested)


def _sort_by_start_longest_first(spans: Column) -> Column:
    return _sort_by(spans, lambda span: [span["start"], -span["end"], ~span["certain"]])


def _max_preceding_end(spans: Column) -> Column:
    """For each span, return the maximum end offset of the preceding spans."""
    return exclusive_scan(spans["end"], lambda max_end, end: F.greatest(max_end, end))


def _sort_by(spans: Column, key_fn: Callable[[Column], list[Column]]) -> Column:
    keyed_spans = F.transform(
        spans, lambda span: F.struct(*key_fn(span), span.alias("span"))
    )
    return F.sort_array(keyed_spans)["span"]
