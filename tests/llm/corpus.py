"""Small test corpora. All texts, languages and addresses are synthetic."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

from furlong.operators.bounded import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with operators' output or temporary columns, plus some that require escaping.
CONFLICTING_COLUMNS = (
    "Score",
    "label",
    "digest",
    "size",
    "count",
    "group",
    "point",
    "leaf",
    "lines",
    "template",
    "component",
    "hub",
    "copies",
    "offset",
    "length",
    "row_no",
    "_salt",
    "host",
    "rank",
    "distance",
    "cell",
    "a.b",
    "odd `name`",
)

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "ta", "su", "ren", "vo", "pa", "ni"],
    "bb": ["sch", "ber", "ung", "eit", "zü", "ach", "dor", "gen", "wal"],
    "cc": ["é", "que", "eau", "ille", "ço", "tre", "oi", "ment", "jou"],
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate text from random synthetic words, averaging about twelve per line."""
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 11 + "\n") for word in words).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in every column, blank, short and very long texts, ties and duplicates."""
    rng = random.Random(1)
    duplicate_text = generate_text(rng, 70)
    return [
        (9001, None, "aa", "web"),
        (9002, "", "aa", "web"),
        (9003, " \t\r\n\x0b\x0c ", None, "web"),
        (9004, "kalo", "aa", None),
        (9005, "12 34 ?!", "bb", "books"),
        (9006, "Émi\u00a0ta \U0001f40e\x00su\u2003lo\r\nta\x1cmi", None, None),
        (9007, generate_text(rng, 60_000), "aa", "books"),
        (9008, "ta" * 30_000, "aa", "books"),
        (9009, duplicate_text, "aa", "web"),
        (9009, duplicate_text, "aa", "web"),
        (9009, generate_text(rng, 70), "aa", "web"),
        (None, duplicate_text, "aa", "web"),
        (None, generate_text(rng, 70), "aa", "web"),
        (None, None, None, None),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame from the rows, adding all `CONFLICTING_COLUMNS` with the value ``extra``."""
    extra_schema = "".join(
        ", `{}` string".format(name.replace("`", "``")) for name in CONFLICTING_COLUMNS
    )
    return create_local_df(
        spark,
        [(*row, *["extra"] * len(CONFLICTING_COLUMNS)) for row in rows],
        schema + extra_schema,
    )


def assert_extra_columns_preserved(rows: list, *overwritten_columns: str) -> None:
    assert all(
        row[name] == "extra"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten_columns
    )
