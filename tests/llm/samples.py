"""Small synthetic corpora and helpers for reading the sample tables without Spark."""

import functools
import os
import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.builders import table

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()


def prose(num_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


LONG_TEXT = prose(40_000, "long")

EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n "),
    (4, "Word"),
    (5, "İstanbul ΣΟΦΟΣ straße 東京 😀 é\x00nul non-breaking, <|endoftext|> done."),
    (6, LONG_TEXT),
    (7, prose(60, "copied")),
    (8, prose(60, "copied")),
    (9, prose(60, "repeated")),
    (9, prose(60, "repeated")),
    (10, prose(60, "one text")),
    (10, prose(60, "another")),
    (None, prose(60, "no id")),
    (None, None),
    (-(2**63), prose(60, "lowest")),
    (2**63 - 1, prose(60, "highest")),
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key score toxic spans words window place shard slot fingerprint group component_id ids start "
    "origin pool document curve_index file count"
).split() + ["odd.name"]


def documents(spark: SparkSession, rows) -> DataFrame:
    return table(spark, list(rows), doc_id="bigint", text="string").coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra")))


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def run_duckdb_query(sql: str, data_dir: str, *tables: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for name in tables:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids
