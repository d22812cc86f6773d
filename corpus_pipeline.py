"""Corpus pipeline from raw documents to token ids. Each stage consumes the previous stage's output.

Every stage processes full texts of any length, preserves extra columns, and returns empty output for empty input.
Duplicate rows and null ids get no special handling, so only the near-duplicate stage deduplicates them.
The final stage overwrites existing columns that have the same names as its output columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import bpe, credentials, decontamination, simhash, toxicity
from skyledger.llm.corpus import is_held_out, read_corpus_table
from skyledger.llm.queries import ENCODING_TOKENIZER
from skyledger.llm.vocabulary import tokenizer_path
from skyledger.plans.scratch import materialize


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size. Transfer to Python holds several copies of a batch, and large ones are no faster."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the dataset's labels. Null and empty texts score lowest."""
    _configure_arrow_batch_size(spark)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return toxicity.drop_toxic(
        docs,
        toxicity.train_toxicity_model(read_corpus_table(spark, data_dir), train_labels),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster. Null and empty texts form one cluster."""
    _configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark. Null and empty texts are kept."""
    _configure_arrow_batch_size(spark)
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder for its verdict. No documents are dropped, and null texts stay null."""
    return credentials.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize documents with BPE, adding `token_ids` and `n_tokens`. Null and empty texts have no tokens."""
    _configure_arrow_batch_size(spark)
    encoded = bpe.encode(docs, tokenizer_path(ENCODING_TOKENIZER))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", redact_secrets),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on a dataset's documents, materializing each stage's output to shared storage."""
    docs = read_corpus_table(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs
