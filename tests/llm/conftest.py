import random

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import read_rows, table

# Column names that the jobs use internally.
CONFLICTING_COLUMN_NAMES = (
    "n_words",
    "kept",
    "words",
    "digest",
    "data",
    "start",
    "length",
    "ids",
    "offset",
    "sequence_id",
    "count",
    "size",
    "shared",
    "text_hash",
    "position",
    "vector",
    "licenses",
    "pii_counts",
    "payload",
    "n_chars",
)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(-1) for name in CONFLICTING_COLUMN_NAMES})


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text``, optional ``lang`` and ``source``, and columns that jobs must ignore."""
    return with_conflicting_columns(
        table(spark, "doc_id bigint, text string, lang string, source string", rows)
    )


def generate_text(seed: int, n_words: int) -> str:
    """Generate a sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(n_words)
    )


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Return edge cases: null, empty and very long texts, null and duplicate ids, duplicate rows, unusual characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b"),
        (4, "one"),
        (5, "ONE"),
        (None, generate_text(1, 90)),
        (None, None),
        (6, generate_text(2, 90)),
        (6, generate_text(2, 90)),
        (7, generate_text(3, 90)),
        (7, generate_text(4, 90)),
        (-(2**62), generate_text(3, 90) + " more"),
        (
            8,
            "Ünï\xa0cödé 漢字 𝄞\x00 x y  z \n\n w\r\nit's <|endoftext|> é ́ ΟΔΟΣ \U0010ffff \x85a",
        ),
        (9, generate_text(5, 30_000)),
        (10, "ab " * 5_000),
        (11, "x" * 9_000),
        (2**62, "a\na\n \n \n#$ a"),
    ]


@pytest.fixture(scope="session")
def corpus(data_dir: str) -> list[tuple]:
    return sorted(
        (row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")
    )
