"""Joins between a large fact table, skewed on the join key, and a lookup table of unknown size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.plans.scratch import materialize_with_metrics

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Safety factor for estimating in-memory size from compressed file size.
_DECOMPRESSION_FACTOR = 16

# Salts are hash-partitioned, so task-sized buckets would often collide. Several smaller buckets balance the load.
_SALTS_PER_TASK = 8

_SALT = "_salt"
_SALT_COUNT = "_salts"


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str
) -> DataFrame:
    """Perform a skew-aware inner, left, left-semi or left-anti join that never sends a hot key to a single task.

    A small lookup is broadcast to avoid shuffling the facts; a large one uses `join_salted`. The lookup is
    computed once. If its file sizes don't show it to be small enough, it is materialized and measured.
    """
    if not is_broadcastable(lookup):
        lookup, (size_bytes,) = materialize_with_metrics(
            lookup, F.sum(F.octet_length(F.to_json(F.struct("*"))))
        )
        if (size_bytes or 0) > BROADCAST_LIMIT_BYTES:
            return join_salted(facts, lookup, on, how, spread_by=spread_by)
    return facts.join(F.broadcast(lookup), list(on), how)


def is_broadcastable(rows: DataFrame) -> bool:
    """Check whether a DataFrame is safe to broadcast, based on the sizes of its source files.

    Spark's size estimate conservatively ignores filters and treats joins as Cartesian products, but does not
    account for generators such as `explode`.
    """
    plan = rows._jdf.queryExecution().optimizedPlan()
    is_within_limit = (
        int(str(plan.stats().sizeInBytes())) * _DECOMPRESSION_FACTOR
        <= BROADCAST_LIMIT_BYTES
    )
    return is_within_limit and "Generate " not in plan.toString()


def join_salted(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Column | str
) -> DataFrame:
    """Perform a sort-merge join that salts hot keys by `spread_by`, replicating lookup rows only for those keys."""
    hot_keys = F.broadcast(_find_hot_keys(facts, on))
    num_salts = F.coalesce(_SALT_COUNT, F.lit(1))

    def add_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            rows.join(hot_keys, list(on), "left")
            .withColumn(_SALT, salt)
            .drop(_SALT_COUNT)
        )

    salted_facts = add_salt(facts, F.pmod(F.hash(spread_by), num_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_facts.join(replicated_lookup.hint("merge"), [*on, _SALT], how).drop(
        _SALT
    )


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than the average shuffle partition, and the number of salts for each.

    There are always fewer such keys than shuffle partitions, regardless of the fact table's size.
    """
    num_partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_counts, (total_rows,) = materialize_with_metrics(
        facts.groupBy(*on).count(), F.sum("count")
    )
    skew_ratio = F.col("count") * num_partitions / F.lit(total_rows)
    return key_counts.filter(skew_ratio > 1).select(
        *on, F.ceil(skew_ratio * _SALTS_PER_TASK).cast("int").alias(_SALT_COUNT)
    )
