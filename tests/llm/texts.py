"""Helpers for building synthetic test documents, including edge cases."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use themselves, for testing name collisions.
CLASHING_COLUMNS = [
    "row",
    "new",
    "item",
    "start",
    "length",
    "words",
    "key",
    "text_key",
    "score",
    "spans",
    "toxic",
    "component",
    "kept",
    "shard",
    "block",
    "partition",
    "ids",
    "part",
    "_shard",
    "with.dot",
]


def generate_text(seed: int, num_words: int, vocabulary: int = 5_000) -> str:
    """Generate a deterministic string of pseudorandom words from `seed`."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(num_words))


def replace_words(text: str, positions: Iterable[int], prefix: str = "x") -> str:
    """Replace the word at each given position with `prefix` followed by that position."""
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def make_documents(
    spark: SparkSession, rows: Iterable[tuple], id_column: str = "doc_id"
) -> DataFrame:
    """Create a multi-partition DataFrame from (id, text) rows."""
    schema = pa.schema([(id_column, pa.int64()), ("text", pa.string())])
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add columns whose names collide with those used by the operators."""
    return rows.withColumns({name: lit("extra") for name in CLASHING_COLUMNS})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)


def _make_word(word_id: int) -> str:
    return "".join(
        "bdfgklmnpr"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "One"),
    (
        5,
        "It's  ÉTÉ ,\u00a0 ΟΔΟΣ e\u0301 漢字 😀\n\n x\u2003 y <|endoftext|>  end. \x00 ",
    ),
    (6, generate_text(6, 30_000)),
    (7, generate_text(7, 40)),
    (7, generate_text(7, 40)),
    (8, generate_text(8, 20)),
    (8, generate_text(9, 25)),
    (-(2**63), generate_text(7, 40)),
    (None, generate_text(10, 15)),
]
