"""Shared helpers for corpus operators: reading text, adding columns and sampling training data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import with_column_once
from skyledger.plans.joins import join_lookup
from skyledger.plans.ordering import cumulative_frame
from skyledger.plans.scratch import materialize, materialize_with_metrics
from skyledger.sources.dataset import table_path

FOLDS = 5

# A text is oversized if it exceeds this multiple of a training sample's per-row byte budget.
_OVERSIZED_ROWS = 64


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table from a dataset directory."""
    return spark.read.parquet(table_path(data_dir, table_name))


def sanitize_text(text_col: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text_col), F.lit(""))


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a row is in the 20% held out from training. A null id belongs to no fold and yields null."""
    return F.crc32(F.col(id_col).cast("string")) % FOLDS == 0


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def quoted_columns(names: Sequence[str]) -> list[Column]:
    """Return quoted column references, so names containing dots or backticks resolve literally."""
    return [F.col("`" + name.replace("`", "``") + "`") for name in names]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, replacing existing columns with the same names."""
    tmp_col = unique_column_name(df, "_record")
    df = with_column_once(df, tmp_col, struct_col)
    return df.withColumns(
        {field: F.col(tmp_col)[field] for field in df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


def replace_text_column(docs: DataFrame, text_col: str, new_text: Column) -> DataFrame:
    """Replace the text column and, if `n_chars` exists, recompute it for rows whose text changed."""
    tmp_col = unique_column_name(docs, "_text")
    updates = {text_col: F.col(tmp_col)}
    if "n_chars" in docs.columns:
        length = F.length(tmp_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.when(
            F.col(tmp_col) != F.col(text_col), length
        ).otherwise(F.col("n_chars"))
    return docs.withColumn(tmp_col, new_text).withColumns(updates).drop(tmp_col)


def balanced_sample(df: DataFrame, hash_col: str, target_rows: int) -> DataFrame:
    """Sample roughly `target_rows` rows by hashing `hash_col`, with an equal quota for each non-null `label`."""
    counts, (n_labels,) = materialize_with_metrics(
        df.filter("label IS NOT NULL").groupBy("label").count(), F.count("*")
    )
    with_counts = join_lookup(df, counts, ["label"], spread_by=hash_col)
    return with_counts.filter(
        F.pmod(F.xxhash64(hash_col), "count") < target_rows / max(n_labels, 1)
    ).drop("count")


def training_sample(examples: DataFrame, max_rows: int, max_bytes: int) -> pa.Table:
    """Sample distinct rows of `text` and non-null `label` in deterministic pseudorandom order, within both limits.

    Rows are selected by hash and size alone, so at most `max_bytes` of text is ever collected in one place.
    Oversized texts are sorted last so that a few of them cannot exhaust the byte budget.
    """
    size = F.octet_length("text")
    sort_cols = ["outsized", "hash", "label", "size"]
    sort_exprs = {
        "outsized": size > _OVERSIZED_ROWS * max_bytes / max(max_rows, 1),
        "hash": F.xxhash64("text"),
    }
    df = (
        examples.select("text", "label", size.alias("size"))
        .filter(F.col("size") <= max_bytes)
        .distinct()
    )
    df = materialize(df.withColumns(sort_exprs))
    candidates = df.select(*sort_cols).orderBy(*sort_cols).limit(max_rows)
    cumulative_bytes = F.sum("size").over(cumulative_frame(Window.orderBy(*sort_cols)))
    within_budget = candidates.withColumn("filled", cumulative_bytes).filter(
        F.col("filled") <= max_bytes
    )
    sample = df.join(F.broadcast(within_budget), sort_cols, "left_semi").toArrow()
    return sample.sort_by([(name, "ascending") for name in sort_cols]).select(
        ["text", "label"]
    )
