"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadbay.sources.tables import create_local_df
from tests.support import data_dir

# Names that the operators use for intermediate or output columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row digest fingerprint root name block key lane rank slot position shard kept stratum good".split(),
    *"n_words N_LINES n_tokens token_ids decoded suspects found spans score host verdict count _key_0 a.b".split(),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate lines of words built from random syllables, determined by ``seed``."""
    rng = random.Random(seed)
    syllables = "an er in on re st th ed ou ly ing tion é ñ".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + (".\n" if index % 15 == 14 else " ") for index, word in enumerate(words)
    ).strip()


def make_edge_case_records() -> list[tuple[int | None, str | None]]:
    """Return records with nulls, blanks, unusual whitespace and Unicode, a very long text, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "ÉCOLE  école\u00a0İ\u2003x\x1c\x85 \U0001f600\x00\r\n\nend\n"),
        (6, generate_text(6, 70_000)),
        (7, generate_text(7)),
        (7, generate_text(7)),
        (7, generate_text(8)),
        (None, generate_text(7)),
        (None, generate_text(9)),
        (-3, " " + generate_text(9).upper()),
    ]


def documents(
    spark: SparkSession, records: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    return create_local_df(
        spark, records, f"doc_id bigint, text string{extra_columns_ddl}"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def read_records(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(record.values()) for record in arrow_table.to_pylist()]


def sort_records(records: Iterable[tuple]) -> list[tuple]:
    """Sort records with nulls last, matching the order of ``tests.support.rows``."""
    return sorted(
        records, key=lambda record: [(value is None, value) for value in record]
    )
