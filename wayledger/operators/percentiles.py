"""Exact values at given ranks per group.

Rows are first collapsed to one row per (group, distinct value) with a count
(map-side partial aggregation), then cumulative counts come from one global
range-partitioned order led by the group, so a group holding most of the rows
is still spread over many tasks and no task holds all values of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayledger.operators.ordering import with_global_position


def values_at_ranks(
    df: DataFrame, groups: Sequence[str], value_col: str, ranks: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Per group: ``n`` non-null values and, for each entry of ``ranks``, the value at that rank.

    An entry maps a result column to a function from the group's count to a
    0-based position among its ascending values.  Null group keys form groups of
    their own; groups without a value have no row.
    """
    keys = F.struct(*[F.col(g) for g in groups]) if groups else F.struct(F.lit(0).alias("_all"))
    counts = df.where(F.col(value_col).isNotNull()).groupBy(keys.alias("_g"), F.col(value_col).alias("_v")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    placed = with_global_position(counts, [F.col("_g").asc(), F.col("_v").asc()], "_p", running=("_c", "_cum"))
    totals = placed.groupBy("_g").agg(
        F.sum("_c").alias("n"), F.min(F.col("_cum") - F.col("_c")).alias("_before")
    )
    # _hi: how many of the group's values are at or below this value.
    stacked = placed.join(totals, "_g").withColumn("_hi", F.col("_cum") - F.col("_before"))
    picks = [F.min(F.when(F.col("_hi") > at(F.col("n")), F.col("_v"))).alias(name) for name, at in ranks.items()]
    return stacked.groupBy("_g", "n").agg(*picks).select(*[f"_g.{g}" for g in groups], "n", *ranks)


def medians(df: DataFrame, groups: Sequence[str], value_col: str, out: str) -> DataFrame:
    """Per group the median: the middle value, or the mean of the two middle ones."""
    middle = values_at_ranks(
        df, groups, value_col, {"_low": lambda n: F.floor((n - 1) / 2), "_high": lambda n: F.floor(n / 2)}
    )
    return middle.select(*groups, ((F.col("_low") + F.col("_high")) / 2).alias(out))


def rank_index_stats(
    df: DataFrame,
    group_col: str,
    value_col: str,
    probabilities: Sequence[tuple[str, float]] = (("p50", 0.50), ("p95", 0.95), ("p99", 0.99)),
) -> DataFrame:
    """Per group: n, mean, min, max and the values at position ``floor(n * p)`` named in ``probabilities``."""
    ranks = values_at_ranks(
        df, [group_col], value_col, {name: lambda n, p=p: F.floor(n * F.lit(p)) for name, p in probabilities}
    )
    moments = df.groupBy(group_col).agg(
        F.avg(value_col).alias("mean"), F.min(value_col).alias("min"), F.max(value_col).alias("max")
    )
    names = [name for name, _ in probabilities]
    return ranks.join(moments, group_col).select(group_col, "n", "mean", *names, "min", "max")
