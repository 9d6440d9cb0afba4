"""Small test corpora and helpers. All words and texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.tables import make_dataframe

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "1234 !!",
    "One",
    "one",
    "ÉCOLE  école école İstanbul ΟΔΟΣ",
    "日本語のテキスト、そして 😀 emoji",
    "nul\x00inside\x0band\x1fcontrols\r\n",
    "it's <|endoftext|>  <|startoftext|> <|ENDOFTEXT|>\n<|endoftext|>x, y.",
    "x" * 5000,
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ne su ta ri vo pe du"
) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering unusual and very long texts, a duplicate row, an id with two texts, and null ids."""
    rows = [*enumerate(EDGE_CASE_TEXTS, start=1000), (2000, generate_text(99, 60_000))]
    return [
        *rows,
        *[(2001, generate_text(98, 30))] * 2,
        (2001, generate_text(97, 30)),
        (None, generate_text(96, 30)),
        (None, None),
    ]


def table(spark, rows, schema: str = DOCUMENTS_SCHEMA, num_partitions: int = 3):
    """Create a DataFrame from `rows` with the given number of partitions."""
    return make_dataframe(spark, schema, rows).repartition(num_partitions)


def with_conflicting_columns(df, *column_names: str):
    """Add columns whose names collide with an operator's internal columns, plus one with a dot in its name."""
    return df.withColumns(
        {
            name: F.lit(f"my {name}")
            for name in ("row", "document", "dotted.name", *column_names)
        }
    )


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a sample table as a list of dicts, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def reference_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def row_multiset(rows) -> Counter:
    """Convert a DataFrame or an iterable of rows to a multiset for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))
