"""Report queries that run the corpus operators on a dataset directory, replacing long lists and texts with digests."""

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    bpe,
    chats,
    credentials,
    decontamination,
    languages,
    personal_data,
    simhash,
    toxicity,
)
from skyledger.llm.corpus import is_held_out, read_corpus_table
from skyledger.llm.spans import format_spans
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.vocabulary import tokenizer_path

ENCODING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"


def sql_statement(name: str) -> str:
    """Load the plain DuckDB SQL that defines a report over the dataset's tables."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def _format_spans(spans: Column, kinds: list[str], *, kind_first: bool) -> Column:
    """Format spans sorted by start offset, then by position in `kinds`. `kind_first` swaps the two sort keys."""

    def with_sort_keys(span: Column) -> Column:
        sort_keys = [
            span.start.alias("start"),
            F.array_position(F.lit(kinds), span.kind).alias("rank"),
        ]
        return F.struct(
            *(sort_keys[::-1] if kind_first else sort_keys),
            span.end.alias("end"),
            span.kind.alias("kind"),
        )

    return format_spans(F.sort_array(F.transform(spans, with_sort_keys)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items they match."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII: counts and a digest of the known-format matches, plus all spans.

    Spans detected only from context get a prefixed kind, such as `likely_phone`.
    """

    def prefix_inferred_kind(span: Column) -> Column:
        return F.when(span.is_seed, span).otherwise(
            span.withField("kind", F.concat(F.lit("likely_"), span.kind))
        )

    kinds = list(personal_data.FORMATS)
    seed_spans = F.filter("personal_data", lambda span: span.is_seed)
    all_kinds = [*kinds, *(f"likely_{kind}" for kind in kinds)]
    return personal_data.find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[_count_spans_of_kind(seed_spans, kind) for kind in kinds],
        F.sha2(_format_spans(seed_spans, kinds, kind_first=True), 256).alias(
            "base_sha256"
        ),
        _format_spans(
            F.transform("personal_data", prefix_inferred_kind),
            all_kinds,
            kind_first=True,
        ).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets: counts and a digest of known-format matches, all spans, and spans by verdict."""
    kinds = [*credentials.FORMATS, credentials.OPAQUE]
    known_format_spans = F.filter(
        "secrets", lambda span: span.kind != credentials.OPAQUE
    )

    def format_verdict_spans(verdict: str) -> Column:
        spans = F.filter("secrets", lambda span: span.verdict == verdict)
        return _format_spans(spans, kinds, kind_first=False).alias(f"{verdict}_spans")

    return credentials.find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *[
            _count_spans_of_kind(known_format_spans, kind)
            for kind in credentials.FORMATS
        ],
        F.sha2(_format_spans(known_format_spans, kinds, kind_first=False), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("secrets"), kinds, kind_first=False).alias("spans"),
        format_verdict_spans(credentials.LIVE),
        format_verdict_spans(credentials.EXAMPLE),
    )


def _count_spans_of_kind(spans: Column, kind: str) -> Column:
    return (
        F.size(F.filter(spans, lambda span: span.kind == kind))
        .cast("long")
        .alias(f"n_{kind}")
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded text."""
    return bpe.encode_and_decode(
        read_corpus_table(spark, data_dir), tokenizer_path(ENCODING_TOKENIZER)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a model's context window."""
    counts = count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_corpus_table(spark, data_dir)
    predictions = languages.identify_languages(
        docs, languages.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out labels."""
    docs = read_corpus_table(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, labels.filter(~is_held_out()))
    )
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML with repaired roles, and report its loss mask and the repairs applied."""
    return chats.format_chats(read_corpus_table(spark, data_dir, "conversations"))
