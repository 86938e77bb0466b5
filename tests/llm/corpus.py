"""Small synthetic corpora and naive single-machine reference implementations of the operators under test."""

import random
import re
from collections.abc import Callable, Sequence
from itertools import combinations
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two\x0bWORDS",
    "naïve Éclair 日本語 😀",
    "nul\0byte",
    "x" * 70_000,
]

# Column names that the operators use internally for intermediate results.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "node",
    "label",
    "bucket",
    "payload",
    "count",
    "n",
    "hash",
    "_row0",
    "_row_key0",
    "_own0",
    "a.b",
]


def table(spark, rows: Sequence[tuple], schema: str, num_partitions: int = 3):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(num_partitions)


def documents(spark, texts: Sequence[str | None], num_partitions: int = 3):
    return table(
        spark, list(enumerate(texts)), "doc_id long, text string", num_partitions
    )


def with_clashing_columns(rows):
    return rows.selectExpr(
        "*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(
                f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def make_random_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "an ble ed en er ha he in ing nd on ou re st th",
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    tokens = text.split()
    for index in rng.sample(range(len(tokens)), n_edits):
        tokens[index] = f"new{rng.random()}"
    return " ".join(tokens)


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase)),
    )


def shingles(text: str | None, shingle_size: int) -> set[tuple]:
    tokens = words(text)
    return {
        tuple(tokens[i : i + shingle_size])
        for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    }


def connected_component_ids(
    n_nodes: int, edges: Sequence[tuple[int, int]]
) -> list[int]:
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [min(members) for members in components]


def find_matching_pairs(items: Sequence, predicate: Callable) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a, b in combinations(range(len(items)), 2)
        if predicate(items[a], items[b])
    ]


def expected_duplicate_clusters(
    texts: Sequence[str | None], shingle_size: int, threshold_pct: int
) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    roots = connected_component_ids(
        len(shingle_sets),
        find_matching_pairs(
            shingle_sets,
            lambda a, b: a and 100 * len(a & b) >= threshold_pct * len(a | b),
        ),
    )
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]
