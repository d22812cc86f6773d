"""CLI commands for the corpus operators. Each reads one Parquet table and writes another, so jobs can be chained."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import (
    bpe,
    chats,
    credentials,
    decontamination,
    languages,
    personal_data,
    simhash,
    spot_signatures,
    token_counts,
    toxicity,
)
from skyledger.plans.scratch import transient_scratch
from skyledger.session import build_session

Step = Callable[[DataFrame, Namespace], DataFrame]


def _drop_toxic(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop all documents classified as toxic."""
    labels = docs.sparkSession.read.parquet(settings.labels)
    return toxicity.drop_toxic(docs, toxicity.train_toxicity_model(docs, labels))


def _dedupe(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(
        docs, shingle_words=settings.shingle_words, radius=settings.radius
    )


def _group_similar(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Assign each document to a cluster of documents with similar body text."""
    return spot_signatures.cluster_similar_documents(
        docs, min_similarity=settings.min_similarity
    )


def _decontaminate(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Drop documents contaminated with benchmark text, or remove only the matching passages."""
    clean_fn = (
        decontamination.cut_benchmark_passages
        if settings.cut
        else decontamination.drop_contaminated
    )
    return clean_fn(
        docs,
        docs.sparkSession.read.parquet(settings.benchmark),
        window_words=settings.window_words,
    )


def _redact_personal_data(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Replace addresses, card and phone numbers, and identifiers in the same contexts with PII type placeholders."""
    bootstrap_config = personal_data.BootstrapConfig(
        min_confidence=settings.min_confidence
    )
    return personal_data.redact_personal_data(docs, settings=bootstrap_config)


def _redact_secrets(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Replace passwords and keys with a marker indicating whether they appear to be live credentials."""
    verdicts = [credentials.LIVE] if settings.live_only else list(credentials.MARKERS)
    ownership_config = credentials.OwnershipConfig(
        settings.repository_column, settings.owner_column
    )
    return credentials.redact_secrets(
        docs, verdicts=verdicts, ownership=ownership_config
    )


def _identify_languages(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Train a language classifier on the labelled documents and predict the language of every document."""
    examples = (
        docs.sparkSession.read.parquet(settings.examples) if settings.examples else docs
    )
    return languages.identify_languages(docs, languages.train_language_model(examples))


def _count_tokens(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Add each document's size in bytes and in tokens."""
    return token_counts.count_tokens(docs, settings.tokenizer, limit=settings.limit)


def _encode(docs: DataFrame, settings: Namespace) -> DataFrame:
    """Add each document's token ids."""
    return bpe.encode(docs, settings.tokenizer)


def _decode(rows: DataFrame, settings: Namespace) -> DataFrame:
    """Decode each row's token ids into readable text."""
    return bpe.decode(rows, settings.tokenizer, readable=True)


def _format_chats(turns: DataFrame, settings: Namespace) -> DataFrame:
    """Repair the roles of conversations and render each as ChatML with a loss mask."""
    return chats.format_chats(
        turns, chats.RepairRules(must_end_with_reply=settings.end_with_reply)
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser for all commands. Each step's docstring is used as its help text."""
    parser = ArgumentParser(
        prog="skyledger.llm", description="Text corpus preparation on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)

    def add_command(name: str, step: Step, **numeric_defaults: float) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=step.__doc__, description=step.__doc__
        )
        command.set_defaults(step=step)
        command.add_argument("input", help="Parquet file or folder to read")
        command.add_argument("output", help="new folder for the result")
        for option, default in numeric_defaults.items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, type=type(default), default=default, help="by default %(default)s"
            )
        return command

    add_command("drop-toxic", _drop_toxic).add_argument(
        "--labels", required=True, help="Parquet table of doc_id and toxic"
    )
    add_command(
        "dedupe",
        _dedupe,
        shingle_words=simhash.SHINGLE_WORDS,
        radius=simhash.MAX_DISTANCE,
    )
    add_command(
        "group-similar", _group_similar, min_similarity=spot_signatures.MIN_SIMILARITY
    )

    decontaminate_cmd = add_command(
        "decontaminate", _decontaminate, window_words=decontamination.WINDOW_WORDS
    )
    decontaminate_cmd.add_argument(
        "--benchmark", required=True, help="Parquet table of item_id and text"
    )
    decontaminate_cmd.add_argument(
        "--cut",
        action="store_true",
        help="keep every document and cut the passages out",
    )

    add_command(
        "redact-personal-data",
        _redact_personal_data,
        min_confidence=personal_data.BootstrapConfig().min_confidence,
    )
    secrets_cmd = add_command("redact-secrets", _redact_secrets)
    secrets_cmd.add_argument(
        "--repository-column",
        default=credentials.OwnershipConfig().repository,
        help="by default source",
    )
    secrets_cmd.add_argument(
        "--owner-column", help="by default the repository's name up to the first slash"
    )
    secrets_cmd.add_argument(
        "--live-only",
        action="store_true",
        help="leave copied examples and placeholders as they are",
    )

    languages_cmd = add_command("identify-languages", _identify_languages)
    languages_cmd.add_argument(
        "--examples", help="learn from this Parquet table of text and lang instead"
    )

    count_cmd = add_command(
        "count-tokens", _count_tokens, limit=token_counts.CONTEXT_TOKENS
    )
    for command in (
        count_cmd,
        add_command("encode", _encode),
        add_command("decode", _decode),
    ):
        command.add_argument(
            "--tokenizer", required=True, help="a local tokenizer.json file"
        )

    chats_cmd = add_command("format-chats", _format_chats)
    chats_cmd.add_argument(
        "--end-with-reply", action="store_true", help="give the assistant the last turn"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command in the active Spark session, creating one if needed. Fails if the output already exists."""
    settings = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"skyledger.llm {settings.command}"
    )
    with transient_scratch():
        settings.step(spark.read.parquet(settings.input), settings).write.parquet(
            settings.output
        )
    return 0
