"""License scans through a positional index of rare words, in built-in functions only.

One pass counts the files that contain each license word. The rarest words of every template are
then indexed with their offsets. A file's occurrences of those words propose where a template would
start; the template's other postings are sought at their relative positions; and what scores well is
accepted if its key phrases stand there too. Only counts per license word are ever shuffled.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.columns import with_struct_fields, nested_literal, let
from cellmeter.llm.license_templates import TEMPLATES, LicenseTemplate

_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORDS_PER_SLACK = 5
_TEMPLATES_SCHEMA = """array<struct<label: string, slack: int, key_phrases: array<string>,
    postings: array<struct<word: string, offset: int, weight: double>>>>"""
_INDEX_SCHEMA = "map<string, array<struct<template: int, offset: int>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = 0.7,
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of (start, label, score) ordered by start.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased; `start`
    counts them from 0. The score is the IDF-weighted share of a template's words that are found in
    place, give or take a word for every five of the template. An edited notice may be listed once
    for each start that fits. Templates are ASCII.

    The whole `text` is scanned in linear time; null or empty has no words and no licenses. Every
    row comes back, repeated ones too, and the new columns replace any of the same names.
    """
    wordings = [_tokenize(template.text) for template in templates]
    idf = _compute_idf(docs, sorted({word for words in wordings for word in words}))
    described = [
        _compile_template(*pair, idf) for pair in zip(templates, wordings, strict=True)
    ]
    index = _build_rare_word_index(described, min_score)

    def scan(words: Column) -> Column:
        def verified(candidate: Column) -> Column:
            template = nested_literal(described, _TEMPLATES_SCHEMA)[
                candidate.bitwiseAND(2**31 - 1).cast("int")
            ]
            return _match(
                words, template, F.shiftright(candidate, 32).cast("int"), min_score
            )

        matches = F.array_compact(F.transform(_find_candidates(words, index), verified))
        n_words = F.size(words).cast("long").alias("n_words")
        return F.struct(n_words, F.sort_array(matches).alias("licenses"))

    return with_struct_fields(docs, let(_words(F.col("text")), scan))


def _words(text: Column) -> Column:
    # The Kelvin sign is the only character outside ASCII whose lower case is an ASCII letter.
    kelvin = F.lit("\N{KELVIN SIGN}")
    stand_in = F.lit("\N{REPLACEMENT CHARACTER}")
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), kelvin, stand_in))
    return F.array_remove(F.split(lowered, _SEPARATOR_PATTERN), "")


def _tokenize(wording: str) -> list[str]:
    words = [word for word in re.split(_SEPARATOR_PATTERN, wording.lower()) if word]
    if not (words and wording.isascii()):
        raise ValueError(f"a license wording must consist of ASCII words: {wording!r}")
    return words


def _compute_idf(docs: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """The IDF of each license word over all files; the empty word stands for every file."""
    known = F.filter(_words(F.col("text")), lambda word: word.isin(vocabulary))
    present = F.explode(F.array_append(F.array_distinct(known), "")).alias("word")
    files = dict(docs.select(present).groupBy("word").count().collect())
    return {
        word: math.log(1 + (files.get("", 0) + 1) / (files.get(word, 0) + 1))
        for word in vocabulary
    }


def _compile_template(
    template: LicenseTemplate, words: list[str], idf: dict[str, float]
) -> dict:
    whole = sum(idf[word] for word in words)
    phrases = map(_tokenize, template.key_phrases or [template.text])
    return {
        "label": template.label,
        "slack": len(words) // _WORDS_PER_SLACK if template.key_phrases else 0,
        "key_phrases": [f" {' '.join(phrase)} " for phrase in phrases],
        "postings": [
            {"word": word, "offset": offset, "weight": idf[word] / whole}
            for offset, word in enumerate(words)
        ],
    }


def _build_rare_word_index(
    described: list[dict], min_score: float
) -> dict[str, list[dict]]:
    """The rarest postings of each template: so many that no match can lack them all."""
    index: dict[str, list[dict]] = {}
    for number, template in enumerate(described):
        unindexed = 1.0
        for posting in sorted(
            template["postings"], key=lambda posting: -posting["weight"]
        ):
            entry = {"template": number, "offset": posting["offset"]}
            index.setdefault(posting["word"], []).append(entry)
            unindexed -= posting["weight"]
            if unindexed < min_score:
                break
    return index


def _find_candidates(words: Column, index: dict[str, list[dict]]) -> Column:
    """The different (start, template) that the file's rare words propose, each packed in a long."""

    def proposals(position: Column) -> Column:
        return F.transform(
            nested_literal(index, _INDEX_SCHEMA)[F.get(words, position)],
            lambda entry: F.shiftleft((position - entry.offset).cast("long"), 32)
            + entry.template,
        )

    rare = F.transform(
        words, lambda word, position: F.when(word.isin(*index), position)
    )
    return F.array_distinct(F.flatten(F.transform(F.array_compact(rare), proposals)))


def _match(words: Column, template: Column, start: Column, min_score: float) -> Column:
    """(start, label, score) if the template stands at `start`, else null."""

    def around(first: Column, count: Column | int) -> Column:
        low = F.greatest(first - template.slack, F.lit(0))
        return F.slice(
            words, low + 1, F.greatest(first + count + template.slack - low, F.lit(0))
        )

    def deduct_if_absent(score: Column, posting: Column) -> Column:
        in_place = F.array_contains(around(start + posting.offset, 1), posting.word)
        return F.when(in_place, score).otherwise(score - posting.weight)

    def has_phrase(phrase: Column) -> Column:
        passage = F.array_join(around(start, F.size(template.postings)), " ")
        return F.concat(F.lit(" "), passage, F.lit(" ")).contains(phrase)

    def accepted(score: Column) -> Column:
        first = F.greatest(start, F.lit(0)).cast("long")
        match = F.struct(
            first.alias("start"), template.label.alias("label"), score.alias("score")
        )
        return F.when(
            (score >= min_score) & F.forall(template.key_phrases, has_phrase), match
        )

    return let(F.aggregate(template.postings, F.lit(1.0), deduct_if_absent), accepted)
