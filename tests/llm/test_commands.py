"""Parquet-to-Parquet tests for each CLI command. All texts, chat turns, addresses and passwords are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from skyledger.llm.commands import main
from skyledger.llm.queries import COUNTING_TOKENIZER
from skyledger.llm.vocabulary import tokenizer_path
from tests.builders import make_df
from tests.llm.texts import make_documents_df, generate_words, write_dataset


@pytest.fixture
def run(tmp_path):
    """Provide a helper that runs a command on a table in `tmp_path` and returns its output sorted by the first column."""

    def run_command(
        command: str, *options: str | Path, table: str = "documents"
    ) -> dict[str, list]:
        output_path = tmp_path / f"{command}.parquet"
        assert (
            main(
                [
                    command,
                    *map(str, (tmp_path / f"{table}.parquet", output_path, *options)),
                ]
            )
            == 0
        )
        result = pq.read_table(output_path)
        return result.sort_by(result.column_names[0]).to_pydict()

    return run_command


def test_duplicates_are_grouped_and_dropped(run, tmp_path):
    first, second = (" ".join(generate_words(seed, 50)) for seed in range(2))
    write_dataset(tmp_path, documents=make_documents_df([first, second, first.upper()]))
    assert run("dedupe", "--radius", "2")["text"] == [first, second]
    assert run("group-similar", "--min-similarity", "0.9")["class_id"] == [0, 1, 0]


@pytest.mark.parametrize(
    ("options", "expected"),
    [([], ["no quote"]), (["--cut"], ["so  it is", "no quote"])],
)
def test_decontaminate_drops_document_or_removes_passage(
    options, expected, run, tmp_path
):
    benchmark = make_df("item_id long, text string", [(0, "two and two make four")])
    write_dataset(
        tmp_path,
        documents=make_documents_df(["so two make four it is", "no quote"]),
        benchmark=benchmark,
    )
    result = run(
        "decontaminate",
        "--benchmark",
        tmp_path / "benchmark.parquet",
        "--window-words",
        "3",
        *options,
    )
    assert result["text"] == expected


def test_redactions_can_be_chained(run, tmp_path):
    write_dataset(
        tmp_path,
        documents=make_documents_df(
            ["me@example.org has token=made-up-value, not token=your_token"]
        ),
    )
    run("redact-personal-data")
    result = run("redact-secrets", "--live-only", table="redact-personal-data")
    assert result["text"] == ["[EMAIL] has token=[SECRET], not token=your_token"]


def test_models_train_on_specified_tables(run, tmp_path):
    write_dataset(
        tmp_path,
        documents=make_documents_df(
            " ".join([*generate_words(i, 9), "rubbish" * (i % 4 == 0)])
            for i in range(80)
        ),
        labels=make_df(
            "doc_id long, toxic int", [(i, int(i % 4 == 0)) for i in range(60)]
        ),
        examples=make_df(
            "text string, lang string", [(" ".join(generate_words(0, 30)), "invented")]
        ),
    )
    assert run("drop-toxic", "--labels", tmp_path / "labels.parquet")["doc_id"] == [
        i for i in range(80) if i % 4
    ]
    assert set(
        run("identify-languages", "--examples", tmp_path / "examples.parquet")[
            "lang_pred"
        ]
    ) == {"invented"}


def test_encoding_matches_token_counts_and_round_trips(run, tmp_path):
    texts = ["Grüße aus 中文, it's late", ""]
    tokenizer_args = ("--tokenizer", tokenizer_path(COUNTING_TOKENIZER))
    write_dataset(tmp_path, documents=make_documents_df(texts))
    encoded = run("encode", *tokenizer_args)
    counts = run("count-tokens", "--limit", "3", *tokenizer_args)
    assert counts["n_tokens"] == list(map(len, encoded["token_ids"])) and counts[
        "over_limit"
    ] == [True, False]
    assert run("decode", *tokenizer_args, table="encode")["decoded"] == texts


def test_format_chats_renders_turns_and_fails_if_output_exists(run, tmp_path):
    turns = make_df(
        "conv_id long, turn int, role string, text string",
        [(1, 0, "user", "Hi"), (1, 1, "user", "Hello")],
    )
    write_dataset(tmp_path, turns=turns)
    assert run("format-chats", "--end-with-reply", table="turns")["roles"] == [
        ["user", "assistant"]
    ]
    with pytest.raises(AnalysisException, match="already exists"):
        run("format-chats", table="turns")
