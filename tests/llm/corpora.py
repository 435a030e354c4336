"""Small test corpora and related helpers. All text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.workspace import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba co de fi gu ha jo ke li mu na po re si tu va".split()
_CLASHING_COLUMNS = """row _row _listed _read key bytes content class parent size kept score found verdict
    position Epoch rank host path paths toxic target a.b""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds rarely share a word trigram."""
    rng = random.Random(str(seed))
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_words(text: str, num_edits: int, seed: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


# (doc_id, text, lang, source): nulls in each column, duplicate IDs and rows, empty and long texts.
EDGE_CASE_ROWS = [
    (1, prose(1, 80), "en", "web"),
    (1, prose(1, 80), "en", "web"),
    (1, prose(2, 80), "en", "books"),
    (None, prose(2, 80), None, None),
    (None, prose(3, 80), "de", "web"),
    (None, None, None, None),
    (2, None, "en", "web"),
    (3, "", "en", ""),
    (4, " \t\r\n", "de", "web"),
    (5, "?!", "de", None),
    (6, "Ünï 😀 字\x00  İ", "de", "ü"),
    (7, prose(4, 120_000), "en", "books"),
    (8, "x" * 300_000, "en", "web"),
    (-(2**63), "one", "en", "web"),
    (2**63 - 1, "One!", "en", "web"),
]


def create_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a multi-partition documents DataFrame from `(doc_id, text, lang, source)` tuples."""
    rows_with_length = [(*row, None if row[1] is None else len(row[1])) for row in rows]
    return create_small_dataframe(spark, rows_with_length, DOCUMENT_SCHEMA).repartition(
        3
    )


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_corpus(
        spark, ((doc_id, text, "en", "web") for doc_id, text in enumerate(texts))
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns."""
    return df.withColumns({name: F.lit("extra") for name in _CLASHING_COLUMNS})


def stored(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_by_id(df: DataFrame, id_column: str = "doc_id") -> dict:
    """Collect rows as dicts keyed by `id_column`, which must be unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[id_column] for row in rows}) == len(rows)
    return {row[id_column]: row for row in rows}


def count_values(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in `columns`."""
    return Counter(map(tuple, df.select(*columns).collect()))


def binary(texts: Iterable[str]) -> pa.Array:
    """Encode texts as an Arrow binary array, the format that tasks receive."""
    return pa.array([text.encode() for text in texts], pa.binary())


def run_corpus_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the documents and benchmark tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
