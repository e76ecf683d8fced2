"""Small synthetic corpora for tests."""

from collections import Counter
from itertools import product
from random import Random

import pyarrow as pa

VOCABULARY = [
    "".join(parts)
    for parts in product(["ka", "mö", "ri", "sté", "un", "lo", "ve", "Ti"], repeat=3)
]
ZIPF_WEIGHTS = [1 / rank for rank in range(1, len(VOCABULARY) + 1)]

# Column names that operators use internally.
CONFLICTING_COLUMNS = "block blob copies digest document found host keep_id kept keys node rank row shard size spans vector".split()

COLUMN_TYPES = {
    "doc_id": pa.int64(),
    "page_id": pa.int64(),
    "vec_id": pa.int64(),
    "size": pa.int64(),
    "quality": pa.int32(),
    "label": pa.int32(),
    "is_bad": pa.bool_(),
    "sources": pa.list_(pa.string()),
    "embedding": pa.list_(pa.float32()),
}


def create_df(spark, columns, rows, partitions=3):
    """Create a DataFrame from the rows, with extra columns whose names collide with operators' internal columns."""
    schema = pa.schema(
        {name: COLUMN_TYPES.get(name, pa.string()) for name in columns.split()}
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
    extra_columns = (
        f"'extra' AS {name}" for name in CONFLICTING_COLUMNS if name not in schema.names
    )
    return df.selectExpr("*", *extra_columns).repartition(partitions)


def documents(spark, rows):
    return create_df(spark, "doc_id text", rows)


def random_text(rng: Random, n_words: int) -> str:
    return " ".join(rng.choices(VOCABULARY, ZIPF_WEIGHTS, k=n_words))


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return " ".join(words)


def edge_case_rows():
    """Return rows covering null, empty, blank and very long texts, duplicate rows, a duplicate id and null ids."""
    rng = Random(99)
    long_text = random_text(rng, 60_000)
    typical_text = random_text(rng, 40)
    null_id_text = random_text(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n"),
        (9004, None),
        (9005, long_text),
        (9006, apply_random_edits(rng, long_text, 30)),
        (9007, "x" * 200_000),
        (9008, typical_text),
        (9008, typical_text),
        (9008, random_text(rng, 40)),
        (None, typical_text),
        (None, null_id_text),
        (None, random_text(rng, 40)),
        (-5, "\x00 𝔘 é"),
    ]


def to_multiset(rows) -> Counter:
    return Counter(map(tuple, rows))


def reference_components(n_nodes, edges):
    """Label each node with the smallest node in its connected component."""
    labels = list(range(n_nodes))
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = [low if label == high else label for label in labels]
    return labels
