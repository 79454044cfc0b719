"""Builders for small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "Two\xa0words here, NOT split\x85there",
    "ÉCOLE İstanbul STRAßE école",
    "日本語のテキスト 😀 🇩🇪 é",
    "nul\x00inside 12345 !!! <|endoftext|> it's   spaced  \n  out ",
    "a a a a a a a a a a a a\r\na a a a a a a a a a a a\r\na a a a a a a a a a a a",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "_key_hash _level batch bucket component count digest dropped failed_rules fingerprint kept "
    "kept_text keeper length line logits n_words node offset others payload piece place rank row "
    "salt score shard spans text_hash toxic"
).split()


def lower(text: str | None) -> str:
    return (text or "").translate(_TO_LOWER)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_text(seed: object, num_words: int, alphabet: str = ascii_lowercase) -> str:
    """Generate random words. Texts from different seeds are very unlikely to share a phrase."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, tag: object = "") -> str:
    tokens = text.split(" ")
    for position in positions:
        tokens[position] = f"changed{tag}x{position}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: Mapping | Iterable, **columns: list
) -> DataFrame:
    """Build a DataFrame from an ID-to-text mapping, (ID, text) pairs, or texts numbered from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    base_columns = {
        "doc_id": pa.array([doc_id for doc_id, _ in pairs], pa.int64()),
        "text": pa.array([text for _, text in pairs], pa.string()),
    }
    return spark.createDataFrame(pa.table(base_columns | columns)).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows), f"{key} is not unique"
    return rows_by_id
