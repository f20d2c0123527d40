"""Joins that handle skewed keys."""

from collections.abc import Sequence
from itertools import chain
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from trendmart.session import estimate_size_bytes, parallelism

# Number of most frequent keys to track. Any other key accounts for less than 1 / _MAX_TRACKED_KEYS of the rows.
_MAX_TRACKED_KEYS = 500

# Maps the hash of a join key to the number of salt buckets to spread its rows over.
HotKeys = dict[int, int]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    *keys: str,
    how: str = "inner",
    keys_of: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with few rows per key. ``how`` is inner, left, left_semi or left_anti.

    The lookup table should be materialized so that its size is measured rather than estimated. It is broadcast if
    within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise the join is salted, which takes an extra pass to
    find hot keys. If ``rows`` is expensive to compute, pass a stored input as ``keys_of`` to scan that instead.
    """
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    return salted_join(
        rows,
        lookup,
        *keys,
        how=how,
        hot=find_hot_keys(rows if keys_of is None else keys_of, *keys),
    )


def can_broadcast(df: DataFrame) -> bool:
    """Check whether a materialized DataFrame is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def find_hot_keys(rows: DataFrame, *keys: str) -> HotKeys:
    """Find keys with more than half the average number of rows per task, using a fixed-size top-k sketch."""
    top_k = call_function(
        "approx_top_k", _hash_join_keys(rows, keys), lit(_MAX_TRACKED_KEYS)
    )
    total, top_keys = rows.agg(F.count("*"), top_k).first()
    num_tasks = parallelism(rows.sparkSession)
    return {
        key_hash: ceil(4 * num_tasks * count / total)
        for key_hash, count in top_keys
        if 2 * num_tasks * count > total
    }


def salted_join(
    rows: DataFrame, lookup: DataFrame, *keys: str, how: str = "inner", hot: HotKeys
) -> DataFrame:
    """Join with the ``hot`` keys of ``rows`` salted across tasks, replicating their ``lookup`` rows for each salt."""
    if not hot:
        return rows.join(lookup, list(keys), how)
    key_hash = _hash_join_keys(rows, keys)
    buckets_by_hash = expr(
        f"map({', '.join(f'{number}L' for number in chain.from_iterable(hot.items()))})"
    )
    num_buckets = (
        when(key_hash.isin(list(hot)), buckets_by_hash[key_hash])
        .otherwise(1)
        .cast("int")
    )
    # Salt by input partition id, which splits even identical rows and is stable across task retries.
    salted = rows.withColumn("_salt", pmod(spark_partition_id(), num_buckets))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _hash_join_keys(rows: DataFrame, keys: Sequence[str]) -> Column:
    return xxhash64(
        *(col(key).cast(rows.schema[key].dataType.simpleString()) for key in keys)
    )
