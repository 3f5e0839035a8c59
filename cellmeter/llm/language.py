"""Language identification using error-correcting output codes.

Every language has a codeword. One logistic classifier over hashed byte n-grams predicts each bit,
and loss-weighted decoding (Escalera, Pujol and Radeva) picks the codeword nearest to the predicted
bits, weighting each bit by its classifier's accuracy on that language.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellmeter.llm.arrays import iter_bounded_chunks, run_offsets
from cellmeter.llm.columns import with_struct_fields

UNDETERMINED = "und"
MAX_LANGUAGES = 1024

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 18
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_NON_LETTERS_TO_SPACES = bytes(
    b if b > 127 or chr(b).isalpha() else 32 for b in range(256)
)
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
_LEARNING_RATE = 2.0
_EPOCHS = 3
_LEAST_UPDATES = 3000
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    `codewords` (+1 or -1) and `trust` (decoding weights) have one row per language. `weights` has
    one row per n-gram hash bucket.
    """

    languages: list[str]
    codewords: np.ndarray
    trust: np.ndarray
    weights: np.ndarray

    def margins(self, text: str) -> np.ndarray:
        """Return the log-odds that each bit of the text's codeword is +1."""
        buckets, values = _ngram_vector(text)
        return values @ self.weights.take(buckets, axis=0)

    def decode(self, margins: np.ndarray) -> tuple[str, float, float]:
        """Return the language with the lowest weighted loss, its probability and the top-2 gap."""
        losses = (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(axis=1)
        odds = np.sort(np.append(np.exp(losses.min() - losses), 0))
        second_prob, top_prob = odds[-2:] / odds.sum()
        return self.languages[losses.argmin()], top_prob, top_prob - second_prob


def train_language_model(
    labelled: DataFrame, rows_per_language: int = 500
) -> LanguageModel:
    """Train a model on `text` and `lang`, using up to `rows_per_language` full texts per language.

    Rows are sampled by a hash of their text, so the model does not depend on row order or
    partitioning. Rows with a null `lang` or no letters are ignored, and duplicates count once.
    If no valid rows remain, the model has no languages. Raises `ValueError` if there are more than
    `MAX_LANGUAGES` distinct labels.
    """
    vectorize_udf = F.arrow_udf(
        _ngram_vectors, "buckets array<int>, values array<float>"
    )
    sample = with_struct_fields(
        _sample_training_data(labelled, rows_per_language), vectorize_udf("text")
    ).drop("text")
    model = _fit(sample.toArrow())
    pa.default_memory_pool().release_unused()
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, min_score_gap: float = 0.2
) -> DataFrame:
    """Add `lang_pred`, its probability `score` and `ambiguous`, based only on the full `text`.

    A prediction is ambiguous if it beats the runner-up by less than `min_score_gap`; ties go to the
    first language in sorted order. If the text is null or has no letters, or the model has no
    languages, the result is `und` with score 0, marked ambiguous. All rows are preserved, including
    duplicates, and existing columns with the same names are overwritten.
    """

    def predict(text: str | None) -> dict:
        if not (text and model.languages and any(map(str.isalpha, text))):
            return {"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": True}
        language, score, score_gap = model.decode(model.margins(text))
        return {
            "lang_pred": language,
            "score": score,
            "ambiguous": bool(score_gap < min_score_gap),
        }

    @F.arrow_udf("lang_pred string, score double, ambiguous boolean")
    def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "ambiguous": pa.bool_(),
        }
        for texts in iter_bounded_chunks(batches, _CHUNK_BYTES):
            yield pa.array(map(predict, texts.to_pylist()), pa.struct(fields))

    return with_struct_fields(docs, predict_udf(F.make_valid_utf8("text")))


def build_codewords(n_languages: int) -> np.ndarray:
    """Build an exhaustive code for a few languages, or pick the best-separated random code."""
    if n_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, 2 ** max(n_languages - 1, 1))
        return 2 * (splits >> np.arange(n_languages)[:, None] & 1) - 1

    def max_pairwise_similarity(code: np.ndarray) -> float:
        return np.triu(code @ code.T.astype(float), 1).max()

    rng = np.random.default_rng(0)
    balanced_code = np.tile(
        np.resize([1, -1], (n_languages, 1)), int(10 * np.log2(n_languages))
    )
    return min(
        (rng.permuted(balanced_code, axis=0) for _ in range(100)),
        key=max_pairwise_similarity,
    )


def _sample_training_data(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """Downsample each language by hash before ranking, so a dominant one cannot skew a task."""
    valid_rows = (
        labelled.select(
            F.col("lang").cast("string"), F.make_valid_utf8("text").alias("text")
        )
        .filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
        .withColumn("draw", F.xxhash64("text") / 2.0**64 + 0.5)
    )
    lang_counts = (
        valid_rows.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has over {MAX_LANGUAGES} different values")
    fractions = F.map_from_arrays(
        F.lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        F.lit([1.5 * rows_per_language / count for _, count in lang_counts]).cast(
            "array<double>"
        ),
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    sampled = valid_rows.filter(F.col("draw") <= fractions[F.col("lang")]).distinct()
    return sampled.withColumn("place", row_number).filter(
        F.col("place") <= rows_per_language
    )


def _ngram_vector(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: n-gram buckets and square roots of their relative frequency."""
    words = text.lower().encode().translate(_NON_LETTERS_TO_SPACES).split()
    ngrams = text_bytes = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(
        np.uint32
    )
    hashes = []
    for offset in range(1, _MAX_NGRAM_LENGTH):
        ngrams = ngrams[:-1] << 8 | text_bytes[offset:]
        hashes.append(ngrams * _HASH_MULTIPLIER >> 32 - _BUCKET_BITS)
    buckets = np.sort(np.concatenate(hashes)).view(np.int32)
    bounds = run_offsets(buckets)
    return buckets[bounds[:-1]], np.sqrt(
        np.diff(bounds).astype(np.float32) / len(buckets)
    )


def _ngram_vectors(texts: pa.Array) -> pa.Array:
    fields = {"buckets": pa.list_(pa.int32()), "values": pa.list_(pa.float32())}
    return pa.array([_ngram_vector(text.as_py()) for text in texts], pa.struct(fields))


def _fit(sample: pa.Table) -> LanguageModel:
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    examples = [
        (
            labels[row],
            *(sample[name][row].values.to_numpy() for name in ("buckets", "values")),
        )
        for row in np.lexsort((labels, sample["draw"].to_numpy()))
    ]
    codewords = build_codewords(len(languages))
    return LanguageModel(
        languages.tolist(), codewords, *_fit_bit_classifiers(examples, codewords)
    )


def _fit_bit_classifiers(
    examples: list[tuple], codewords: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit one classifier per bit by stochastic gradient descent and return (trust, weights).

    `trust` holds the decoding weights: each classifier's per-language accuracy, measured on each
    example before training on it and normalized to a mean of one per language.
    """
    weights = np.zeros((2**_BUCKET_BITS, codewords.shape[1]), np.float32)
    correct_counts = np.ones(codewords.shape)
    rng = np.random.default_rng(0)
    for epoch in range(max(_EPOCHS, _LEAST_UPDATES // max(len(examples), 1))):
        for idx in rng.permutation(len(examples)):
            label, buckets, values = examples[idx]
            active_weights = weights.take(buckets, axis=0)
            signed_margins = codewords[label] * (values @ active_weights)
            if epoch == 0:
                correct_counts[label] += signed_margins > 0
            step = _LEARNING_RATE * codewords[label] / (1 + np.exp(signed_margins))
            weights[buckets] = active_weights + np.outer(
                values, step.astype(np.float32)
            )
    return correct_counts / correct_counts.mean(axis=1, keepdims=True), weights
