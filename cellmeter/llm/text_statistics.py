"""Counts that tell prose from junk, computed within each row by built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.llm.columns import let

_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
_WORD_CHAR_PATTERN = r"[^\x20\x09-\x0D]"
_SYMBOL_PATTERN = r"[#*$%&|<>]+"
_WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """A struct of longs; all are 0 for a null or empty text. ASCII white space separates words.

    - `n_words`, and `word_chars`, the code points in them;
    - `n_symbols`, the characters among `#*$%&|<>`;
    - `n_lines` that have a word, and `n_dup_lines`, those of them that equal an earlier one;
    - `n_repeat_words`, the words inside any run of three that occurs twice or more.
    """

    def count(whole: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(whole)
            - F.length(F.regexp_replace(whole, _SYMBOL_PATTERN, "")),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def split(whole: Column) -> Column:
        words = F.array_remove(F.split(whole, _WHITESPACE_PATTERN), "")
        lines = F.filter(
            F.split(whole, "\n"), lambda line: line.rlike(_WORD_CHAR_PATTERN)
        )
        return let(F.array(words, lines), lambda both: count(whole, both[0], both[1]))

    return let(F.coalesce(text, F.lit("")), split)


def _repeated_words(words: Column) -> Column:
    """Sorting hashes finds the few windows that may repeat; sorting their words settles it."""

    def window_at(start: Column) -> list[Column]:
        return [F.get(words, start + offset) for offset in range(_WINDOW_WORDS)]

    def hashed(start: Column) -> Column:
        return F.shiftleft(F.hash(*window_at(start)).cast("long"), 32) + start

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window_at(start)).alias("words"), start.alias("start")
        )

    entries = F.transform(F.sequence(F.lit(0), F.size(words) - _WINDOW_WORDS), hashed)
    suspects = _filter_duplicate_key_entries(
        entries, lambda entry: F.shiftright(entry, 32)
    )
    starts = _filter_duplicate_key_entries(
        F.transform(suspects, spelled), lambda entry: entry["words"]
    )["start"]
    covered = F.flatten(
        F.transform(starts, lambda at: F.sequence(at, at + _WINDOW_WORDS - 1))
    )
    return F.when(
        F.size(words) > _WINDOW_WORDS, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _filter_duplicate_key_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key, which leads their sort order, is also that of another entry."""

    def keep_twins(ordered: Column) -> Column:
        def has_twin(entry: Column, at: Column) -> Column:
            before = key(F.get(ordered, at - 1))
            after = key(F.get(ordered, at + 1))
            return (key(entry) == before) | (key(entry) == after)

        return F.filter(ordered, has_twin)

    return let(F.sort_array(entries), keep_twins)
