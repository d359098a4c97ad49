"""Synthetic documents and reference helpers for the corpus tests."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

ENGLISH_SYLLABLES = "th he in er an re on at en nd ing ou ble st wh".split()
FRENCH_SYLLABLES = "eau que é è ment oi ier aux elle ç tre eux".split()
RUSSIAN_SYLLABLES = "по ст ра но ка ли ен то вы ов".split()

# Column names the operators use internally, added to test inputs to catch name collisions.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "document",
    "score",
    "spans",
    "key",
    "component_id",
    "n_tokens",
    "sanitised",
    "a.b",
)


def generate_text(
    rng: random.Random, num_words: int, syllables: list[str] = ENGLISH_SYLLABLES
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long text, a null ID, and three copies of one row."""
    rng = random.Random(99)
    texts = [
        None,
        "",
        " \t\n",
        "!!! ???",
        "x" * 70_000,
        generate_text(rng, 40_000),
        "\x00 😀 ünï cödé K İ",
    ]
    duplicate_row = (first_id + len(texts), generate_text(rng, 60))
    return [
        *enumerate(texts, first_id),
        (None, generate_text(rng, 30)),
        duplicate_row,
        duplicate_row,
        duplicate_row,
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_columns: str
) -> DataFrame:
    """Build a DataFrame of ``doc_id``, ``text`` and string ``extra_columns``, plus ``CONFLICTING_COLUMN_NAMES``."""
    schema = pa.schema(
        [
            ("doc_id", pa.int64()),
            *((name, pa.string()) for name in ("text", *extra_columns)),
        ]
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def plain_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
