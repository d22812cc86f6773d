"""Tests for every document operator and pipeline stage on edge-case rows with conflicting columns and on empty input."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from skyledger.llm import (
    bpe,
    credentials,
    decontamination,
    languages,
    personal_data,
    simhash,
    toxicity,
)
from skyledger.llm.corpus import read_corpus_table
from skyledger.llm.queries import COUNTING_TOKENIZER, ENCODING_TOKENIZER
from skyledger.llm.spot_signatures import cluster_similar_documents, with_fingerprints
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.vocabulary import tokenizer_path
from tests.builders import make_df
from tests.llm.texts import DOCUMENTS_SCHEMA, generate_words

# The email address and token are synthetic.
DUPLICATE_ROW = (
    1,
    "write to me@example.org with token=made-up-value",
    "en",
    "home",
    48,
)
ROWS = [
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    (None, None, None, None, None),
    (1, "", "de", None, 0),
    (2, " ".join(generate_words(1, 100_000)), None, "home", None),
]
CONFLICTING_COLUMNS = (
    "_record _text _key _place _hits _digest _more _spans _secrets _salt row rank id label count fingerprint "
    "score predicted n_words contaminated n_tokens token_ids candidates seeds owner secrets kind odd.name"
).split()

OPERATORS = {
    "contamination": lambda spark, docs, data_dir: decontamination.find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ),
    "groups": lambda spark, docs, data_dir: simhash.near_duplicate_groups(docs),
    "fingerprints": lambda spark, docs, data_dir: with_fingerprints(
        docs, others={"source": "source"}
    ),
    "classes": lambda spark, docs, data_dir: cluster_similar_documents(docs),
    "personal_data": lambda spark, docs, data_dir: personal_data.redact_personal_data(
        docs
    ),
    "round_trip": lambda spark, docs, data_dir: bpe.encode_and_decode(
        docs, tokenizer_path(ENCODING_TOKENIZER)
    ),
    "counts": lambda spark, docs, data_dir: count_tokens(
        docs, tokenizer_path(COUNTING_TOKENIZER)
    ),
    "secrets": lambda spark, docs, data_dir: credentials.find_secrets(docs),
    "languages": lambda spark, docs, data_dir: languages.identify_languages(
        docs, languages.train_language_model(docs)
    ),
    "scores": lambda spark, docs, data_dir: toxicity.score_toxicity(
        docs,
        toxicity.train_toxicity_model(
            docs, read_corpus_table(spark, data_dir, "labels")
        ),
    ),
}
STEPS = OPERATORS | dict(STAGES)


def make_edge_case_documents(rows: list[tuple]) -> DataFrame:
    return make_df(DOCUMENTS_SCHEMA, rows).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


@pytest.fixture(scope="module")
def results(spark, recordings) -> Iterator[dict[tuple[str, int], Future]]:
    """Yield futures keyed by (step, input row count). Jobs run concurrently because a small job leaves most cores idle."""
    dfs_by_row_count = {
        len(rows): make_edge_case_documents(rows) for rows in (ROWS, [])
    }
    data_dir = str(recordings / "sf0.01")

    def run_step(name: str, row_count: int) -> list[dict]:
        return (
            STEPS[name](spark, dfs_by_row_count[row_count], data_dir)
            .toArrow()
            .to_pylist()
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            (name, row_count): pool.submit(run_step, name, row_count)
            for name in STEPS
            for row_count in dfs_by_row_count
        }


@pytest.mark.parametrize("name", STEPS)
def test_empty_input_returns_empty_output(name, results):
    assert results[name, 0].result() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_returns_one_row_per_input_row(name, results):
    assert sorted(row["doc_id"] or 0 for row in results[name, len(ROWS)].result()) == [
        0,
        1,
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("name", [name for name, _ in STAGES[:-1]])
def test_stage_preserves_clean_rows_and_input_columns(name, results):
    rows = results[name, len(ROWS)].result()
    assert sorted(row["doc_id"] or 0 for row in rows) == (
        [1, 1, 2] if "dedup" in name else [0, 1, 1, 1, 2]
    )
    assert all(list(row) == make_edge_case_documents([]).columns for row in rows)
    assert {row[column] for row in rows for column in CONFLICTING_COLUMNS} == {"mine"}


def test_final_stage_overwrites_only_its_output_columns(results):
    rows = results[STAGES[-1][0], len(ROWS)].result()
    assert sorted(bool(row["token_ids"]) for row in rows) == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert all(
        row["n_tokens"] == len(row["token_ids"]) and row["_record"] == "mine"
        for row in rows
    )
