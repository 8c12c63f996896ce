"""Helpers for building small test corpora. All texts, including the edge cases, are synthetic."""

import os
import random
import re
from collections.abc import Hashable, Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.making import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "no break here 　 nor\x85 \x1c there",
    "ÉCOLE İstanbul ǅ ß 🌿🌿 é 漢字かな",
    "it's  <|endoftext|> they'LL\n\n  go<|endoftext|><|endoftext|> 3.14, 'tis  ",
    "nul\0inside #$% a|b",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key row copy size words lines line fingerprint component shard position kept n_words n_tokens digest "
    "turns layout pieces place weight target"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: Hashable, n_words: int) -> str:
    """Generate ``n_words`` random words, nearly all distinct."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=rng.randint(3, 8)))
        for _ in range(n_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Return ``text`` with the words at the given positions replaced."""
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_columns_ddl: str = ""
) -> DataFrame:
    return make_df(
        spark, f"doc_id long, text string {extra_columns_ddl}", rows
    ).repartition(3)


def make_edge_case_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Build rows covering null, empty and very long texts, a duplicate row, two texts sharing an ID, and a null ID."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text("long", long_text_words)], start=-3)
    )
    duplicate_row = (50, generate_text("twice", 30))
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (51, generate_text("this", 20)),
        (51, generate_text("that", 20)),
        (None, generate_text("no id", 20)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra")
        for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]
        if name not in df.columns
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component, computed by merging sets."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in component_by_node[src]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node
