"""Small synthetic corpora for tests."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row score label digest block count start ids spans edges keep turn findings fingerprint host rule".split()


def random_text(seed: object, num_words: int, words_per_line: int = 10**9) -> str:
    """Generate reproducible random text that differs for each seed."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )
    return "".join(
        word + ("\n" if n % words_per_line == 0 else " ")
        for n, word in enumerate(words, 1)
    )[:-1]


# Null, empty, blank, non-Latin, duplicate and very long texts, plus null, negative and duplicate ids.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "数据 🙂 a\x00b  c  \n d ▁e <|endoftext|> it's "),
    (5, random_text("twice", 40, 9)),
    (5, random_text("twice", 40, 9)),
    (None, random_text("no id", 30)),
    (-(2**62), "x" * 700),
    (2**62, random_text("long", 60_000, 50)),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a three-partition DataFrame of ``(doc_id, text)``, with optional extra columns to test name collisions."""
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: F.lit("extra") for name in CONFLICTING_COLUMNS if add_conflicting_columns
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
