"""Helpers for building synthetic test corpora."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewarden.frames import create_local_dataframe
from tablewarden.llm.corpus import WORD_PATTERN

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *(
        "row",
        "spans",
        "cell",
        "fitted",
        "first",
        "rejected",
        "group",
        "count",
        "size",
        "shard",
    ),
    *(
        "length",
        "score",
        "kept",
        "topic",
        "n_tokens",
        "host",
        "weight",
        "value",
        "text_hash",
    ),
    "a.b",
]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = (
    "ba",
    "den",
    "ki",
    "lor",
    "mu",
    "nep",
    "os",
    "ra",
    "sil",
    "tu",
    "vä",
    "we",
)


def tokenize(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        (text or "").translate(_ASCII_LOWERCASE_MAP) if lower else text or "",
    )


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate text from random pseudo-words, averaging about 12 words per line."""
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return "".join(
        word + ("\n" if rng.random() < 0.08 else " ") for word in words
    ).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a documents DataFrame from `(id, text)` or `(id, text, lang, source)` rows."""
    padded_rows = [(*row, "en", "web")[:4] if len(row) == 2 else row for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    return create_local_dataframe(spark, rows_with_length, DOCUMENTS_SCHEMA).coalesce(2)


def make_edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, blank and very long text, and duplicate rows/ids."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 60)
    return [
        (None, generate_text(rng, 40), "en", "web"),
        (9001, None, "en", "web"),
        (9002, "", None, "web"),
        (9003, " \t\n\x0b\x0c\r", "en", None),
        (9004, generate_text(rng, 150_000), None, None),
        (9005, duplicate_text, "en", "web"),
        (9005, duplicate_text, "en", "web"),
        (9006, "Ünï 😀 a\u00a0b\x1cc\u2028d İ", "fr", "web"),
        (None, None, None, None),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMNS})
