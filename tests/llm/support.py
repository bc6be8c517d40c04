"""Synthetic test documents and pure-Python reference implementations of shared operator logic."""

import hashlib
import random
import re
import string
import zlib
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from lapwise.sources.tables import table_path
from tests.support import make_df

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that requires quoting.
COLLIDING_COLUMN_NAMES = "row doc score fingerprint spans hits ids label n_words kept count part training a.b".split()

_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER_TABLE)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def odd_documents() -> list[Document]:
    """Return edge cases: nulls, blanks, unusual characters, duplicate rows and IDs, long texts."""
    base_text = generate_text(1, 120)
    long_text = generate_text(2, 130_000)
    return [
        (5, base_text),
        (5, base_text),
        (3, base_text.replace(" ", "\t\r\n ")),
        (None, base_text),
        (None, generate_text(3, 70)),
        (None, None),
        (7, None),
        (8, ""),
        (9, " \x0b\x0c "),
        (10, f" {base_text} "),
        (11, base_text.upper()),
        (12, generate_text(4, 60)),
        (12, generate_text(4, 61)),
        (13, "one"),
        (14, "One two"),
        (
            -15,
            "É é ß\u0085İ 車🏁 \x00\x1c ▁ <s> "
            + "x" * 31
            + " "
            + "x" * 32
            + " "
            + "x" * 33,
        ),
        (2**62, "la " * 400),
        (16, "la " * 75),
        (17, long_text),
        (18, generate_text(5, 30) + "\n" + long_text[-900:]),
        (19, "z" * 100_000),
    ]


def documents(
    spark: SparkSession, rows: list[Document], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned documents DataFrame with extra columns to expose name collisions."""
    docs = make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    return docs.select("*", *(lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(Path(table_path(data_dir, table_name)), columns=list(columns))
    return [tuple(row.values()) for row in table.to_pylist()]


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_rows_unchanged(actual_df: DataFrame, expected: list[Document]) -> None:
    assert actual_df.columns == ["doc_id", "text", *COLLIDING_COLUMN_NAMES]
    assert to_multiset(actual_df) == Counter(
        (*row, *COLLIDING_COLUMN_NAMES) for row in expected
    )
