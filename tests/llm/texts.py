"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "?!",
    "x",
    "\x00",
    "\ufeffİstanbul ΣΟΦΟΣ ẞ",
    "😀 😀 中文 é",
    "a b c d e f",
]


def make_documents_df(
    texts: Iterable[str | None], sources: Iterable[str | None] | None = None
) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    texts = list(texts)
    rows = zip(texts, sources or ["home"] * len(texts), strict=True)
    return make_df(
        DOCUMENTS_SCHEMA,
        [
            (doc_id, text, "en", source, len(text or ""))
            for doc_id, (text, source) in enumerate(rows)
        ],
    )


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[key] is None, row[key])
    )


def generate_words(seed: int, count: int, letters: str = "abcdefgh") -> list[str]:
    """Generate `count` random words from `letters` using the given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(letters, k=rng.randint(2, 11))) for _ in range(count)]


def read_document_texts(data_dir: Path) -> list[str]:
    """Return a dataset's document texts, ordered by `doc_id`."""
    return (
        pq.read_table(data_dir / "documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def write_dataset(data_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        pq.write_table(df.toArrow(), data_dir / f"{name}.parquet")
    return str(data_dir)
