"""Helpers for building and reading small synthetic test corpora."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCS_SCHEMA = "doc_id long, text string"
FULL_DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "É",
    "\0",
    "😀 😀",
    "12 34",
    "a b c",
    "\n\nA\r\nA\n",
]

_SYLLABLES = {
    "aa": "ta ke mi no ru sa yo chi wa ni".split(),
    "bb": "sch ung ber ein keit lich ver pf ü st".split(),
    "cc": "eau tion oi é lle ment ç ou ier qu".split(),
}


def generate_text(seed: int | str, n_words: int, lang: str = "aa") -> str:
    """Generate text in a synthetic language, deterministically for a given seed."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace up to `n_edits` randomly chosen words with placeholder tokens."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def create_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its `doc_id`."""
    return create_df(spark, enumerate(texts), DOCS_SCHEMA)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a constant column for each name, plus one whose name requires quoting."""
    return df.withColumns(dict.fromkeys([*names, "odd.name"], F.lit("extra")))


def column(df: DataFrame, *names: str) -> list:
    """Collect one column as values, or several as tuples, ordered by `doc_id`."""
    rows = sorted(df.toArrow().to_pylist(), key=lambda row: row["doc_id"] or 0)
    return [tuple(map(row.get, names)) if names[1:] else row[names[0]] for row in rows]


def read_table_columns(data_dir: str, table: str, *names: str) -> list[tuple]:
    """Read the given columns of a Parquet table as tuples, sorted by the first column."""
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(names)
    ).to_pydict()
    return sorted(zip(*columns.values()), key=lambda row: row[0])
