"""Synthetic documents and helpers for the corpus tests."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba ke di lo mu ra se ti vo nu pa ge fi zo wu ña ré öl".split()
_STOP_WORDS = "the of and to in is that for".split()

# Column names the operators use internally, added to test inputs to catch collisions.
_INTERNAL_COLUMN_NAMES = (
    "found Document key row size range rank lane lines gone others _lane".split()
)

Row = tuple[int | None, str | None]


def generate_text(seed: Hashable, num_words: int = 60) -> str:
    """Generate one line of synthetic sentences, deterministic for a given seed."""
    rng, words = random.Random(str(seed)), []
    for i in range(num_words):
        pseudoword = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else pseudoword
        words.append(word.capitalize() if i % 10 == 0 else word + "." * (i % 10 == 9))
    return " ".join(words)


def replace_random_words(text: str, seed: Hashable, changes: int = 1) -> str:
    """Replace up to ``changes`` randomly chosen words with synthetic ones."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "".join(rng.choices(_SYLLABLES, k=3))
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (900, None),
    (901, ""),
    (902, " \t\n\r\n"),
    (903, "?!"),
    (904, "One"),
    (905, "two WORDS"),
    (906, "Ünïcode ÉTÉ 日本語 🙂 nul\x00byte\x1c <|endoftext|>  \n\n tail "),
    (907, generate_text("repeated row")),
    (907, generate_text("repeated row")),
    (908, generate_text("one id")),
    (908, generate_text("two texts")),
    (None, generate_text("no id")),
    (None, None),
    (-(2**63), generate_text("least id")),
    (909, "x" * 70_000),
    (910, "\n".join(generate_text(("long", line), 100) for line in range(500))),
]


def documents(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    """Build a multi-partition documents DataFrame with extra columns that reuse internal names."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {
        name: lit("theirs") for name in ["source", *_INTERNAL_COLUMN_NAMES]
    }
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    return sort_rows(map(tuple, df.select(*columns).collect()))


def sort_rows(rows: Iterable) -> list:
    return sorted(rows, key=repr)


def connected_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[int]:
    """Label each node with the smallest node index in its connected component."""
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted([labels[src], labels[dst]])
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels


def min_ids_by_group(
    ids: Sequence[int | None], groups: Sequence[int]
) -> list[int | None]:
    """Return the smallest non-null ID in each item's group, or ``None`` if there is none."""
    id_groups = sorted(
        ((i, group) for i, group in zip(ids, groups) if i is not None), reverse=True
    )
    min_ids = {group: item_id for item_id, group in id_groups}
    return [min_ids.get(group) for group in groups]


def assert_extra_columns_preserved(df: DataFrame) -> None:
    assert set(collect_tuples(df, *_INTERNAL_COLUMN_NAMES)) == {
        ("theirs",) * len(_INTERNAL_COLUMN_NAMES)
    }
