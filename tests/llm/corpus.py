"""Small test corpora. All texts are synthetic, including the abusive language in toxic ones."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = (
    "ba be bi bo da de di do ka ke ki ko la le li lo ma me mi mo na né nü ño".split()
)
# Column names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "node",
    "row",
    "label",
    "n_tokens",
    "topic",
    "matches",
    "a.b",
)


def generate_text(num_words: int, seed: object) -> str:
    """Generate seeded random text with very few repeated word sequences."""
    rng = random.Random(str(seed))
    lengths = (rng.randint(1, 3) for _ in range(num_words))
    return " ".join("".join(rng.choices(SYLLABLES, k=length)) for length in lengths)


def replace_words(text: str, positions: Iterable[int], seed: object = 0) -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


# Nulls, blanks, unusual characters, very long texts and words, and duplicate IDs and rows.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\v\f"),
    (4, "one"),
    (5, "ONE\n"),
    (6, "É\xa0é\x1c\x85 \0 İß 漢字 🙂 x\r\n\n"),
    (7, generate_text(30_000, "long")),
    (8, "z" * 70_001),
    (9, generate_text(40, "repeated")),
    (9, generate_text(40, "repeated")),
    (10, generate_text(40, "first version")),
    (10, generate_text(50, "second version")),
    (None, generate_text(40, "repeated")),
    (None, None),
    (-(2**63), generate_text(40, "lowest")),
    (2**63 - 1, generate_text(40, "lowest")),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], **extra_columns: list
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows plus conflicting columns."""
    ids, texts = zip(*rows) if (rows := list(rows)) else ((), ())
    conflicting_columns = {
        name: pa.array(["clash"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    base_columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    return spark.createDataFrame(
        pa.table(base_columns | conflicting_columns | extra_columns)
    ).coalesce(2)


def labels(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def reference_components(
    ids: Iterable[int], links: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    components = {node: {node} for node in ids}
    for a, b in links:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}
