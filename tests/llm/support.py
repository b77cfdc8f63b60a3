"""Small synthetic corpora and helpers for testing the corpus operators."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Mapping

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tamis.sources.tables import create_literal_df
from tests.support import data_dir

EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "\0", "é 😀 x\x1c\x85", "x" * 300]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    block bucket candidates component_id copy copy_key draw features fold id kept key leaf n part
    point probability rawPrediction row score seed shard size spans start target weight
""".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_random_text(
    rng: random.Random, n_words: int, vocab_size: int = 5000
) -> str:
    return " ".join(f"wé{rng.randrange(vocab_size)}" for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    tokens = words(text)
    for position in rng.sample(range(len(tokens)), n_edits):
        tokens[position] = f"x{rng.randrange(10**9)}"
    return " ".join(tokens)


def corpus(spark: SparkSession, rows: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame of documents from `(doc_id, text)` pairs."""
    pairs = rows.items() if isinstance(rows, Mapping) else rows
    return create_literal_df(spark, pairs, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = {
        name: create_map(lit(name), lit(1))
        for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]
    }
    return df.withColumns(extra_cols)


def load_sample_rows(scale: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def load_sample_texts(scale: str) -> dict[int, str]:
    return {row["doc_id"]: row["text"] for row in load_sample_rows(scale, "documents")}


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}
