"""Order-dependent operators that never funnel a whole table into one task.

``with_global_position`` numbers rows in a total order the way ``zipWithIndex``
does, but with DataFrame operations: a range-partitioned sort written once to
the shared folder, one count per partition, and a running sum over those counts
(one row per partition, so the only single-task step is bounded by the
partition count).

``rolling_over_last`` evaluates a "last N rows" window over a global order by
cutting the ordered rows into blocks of ``block_size`` and copying the last
N - 1 rows of each block into the next, so every frame lies inside one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayledger.session import new_output_dir

_PID, _MID, _CNT, _OFF, _TOTAL = "_wl_pid", "_wl_mid", "_wl_cnt", "_wl_off", "_wl_total"


def with_global_position(
    df: DataFrame,
    order: Sequence[Column],
    pos_col: str = "pos",
    total_col: str | None = None,
    running: tuple[str, str] | None = None,
) -> DataFrame:
    """Add ``pos_col``: the 0-based position of each row in ``order``.

    Rows tied on every order expression receive adjacent positions in an
    unspecified order.  ``total_col`` (optional) carries the row count.
    ``running=(value, out)`` (optional) adds ``out``, the sum of ``value`` over
    all rows up to and including this position.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, "ordered-rows")
    # Written once: partition numbers and places inside them come from one sort,
    # and both the counts and the positions below are read from that copy.
    (
        df.orderBy(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .write.parquet(path)
    )
    ordered = spark.read.parquet(path)
    aggs = [F.count(F.lit(1)).alias(_CNT)]
    if running:
        aggs.append(F.sum(running[0]).alias("_wl_psum"))
    counts = ordered.groupBy(_PID).agg(*aggs)
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = [
        _PID,
        F.coalesce(F.sum(_CNT).over(before), F.lit(0)).alias(_OFF),
        F.sum(_CNT).over(Window.partitionBy()).alias(_TOTAL),
    ]
    if running:
        offset_cols.append(F.coalesce(F.sum("_wl_psum").over(before), F.lit(0)).alias("_wl_soff"))
    # One row per shuffle partition: bounded by the partition count.
    offsets = counts.select(*offset_cols)
    placed = ordered
    if running:
        # Within one range partition (one task's rows, already balanced by the sort).
        inside = Window.partitionBy(_PID).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)
        placed = placed.withColumn("_wl_inside", F.sum(running[0]).over(inside))
    placed = placed.join(F.broadcast(offsets), _PID)
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    placed = placed.withColumn(pos_col, F.col(_OFF) + local)
    if running:
        placed = placed.withColumn(running[1], F.col("_wl_soff") + F.col("_wl_inside")).drop("_wl_soff", "_wl_inside")
    if total_col:
        placed = placed.withColumn(total_col, F.col(_TOTAL))
    return placed.drop(_PID, _MID, _OFF, _TOTAL)


def rank_within_groups(df: DataFrame, group: str, order: Sequence[Column], rank_col: str) -> DataFrame:
    """``row_number()`` within ``group`` by ``order`` without a per-group window.

    Rows are numbered in one global (range-partitioned) order led by the group,
    so a group holding a large share of all rows is spread over many tasks; a
    row's rank is its position minus its group's first position.
    """
    placed = with_global_position(df, [F.col(group).asc(), *order], "_wl_gpos")
    starts = placed.groupBy(F.col(group).alias("_wl_g")).agg(F.min("_wl_gpos").alias("_wl_gstart"))
    # Null-safe: a null group key is a group of its own, as in a window.
    ranked = placed.join(starts, F.col(group).eqNullSafe(F.col("_wl_g")))
    ranked = ranked.withColumn(rank_col, F.col("_wl_gpos") - F.col("_wl_gstart") + 1)
    return ranked.drop("_wl_gpos", "_wl_gstart", "_wl_g")


def with_previous_in_group(
    df: DataFrame, group: str, order: Sequence[Column], columns: Sequence[str], prefix: str = "prev_"
) -> DataFrame:
    """Add ``prefix + c`` for each column: its value on the previous row of the same group.

    Equivalent to ``lag`` over ``partitionBy(group).orderBy(order)``; computed by
    joining each row with the row one position earlier in the global order, so
    no group is ever gathered into one task.
    """
    placed = with_global_position(df, [F.col(group).asc(), *order], "_wl_gpos")
    previous = placed.select(
        (F.col("_wl_gpos") + 1).alias("_wl_gpos"),
        F.col(group).alias("_wl_pgroup"),
        *[F.col(c).alias(prefix + c) for c in columns],
    )
    joined = placed.join(previous, "_wl_gpos", "left")
    same = F.col("_wl_pgroup").eqNullSafe(F.col(group))
    return joined.select(
        *[F.col(c) for c in df.columns],
        *[F.when(same, F.col(prefix + c)).alias(prefix + c) for c in columns],
    )


def running_total_within_groups(
    df: DataFrame, group: str, ts: str, value: str, out: str
) -> DataFrame:
    """Sum of ``value`` over the group's rows with ``ts`` at or before this row's.

    Rows with equal ``ts`` share one total (a RANGE frame); null ``ts`` sorts
    after all others and nulls are equal to each other.  Computed from global
    prefix sums: total = prefix at the end of this row's tie group minus the
    prefix just before the group's first row.
    """
    placed = with_global_position(
        df, [F.col(group).asc(), F.col(ts).asc_nulls_last()], "_wl_gpos", running=(value, "_wl_cum")
    )
    ends = placed.groupBy(group, ts).agg(F.max("_wl_gpos").alias("_wl_end"))
    at_end = ends.join(
        placed.select(F.col("_wl_gpos").alias("_wl_end"), F.col("_wl_cum").alias("_wl_cum_end")), "_wl_end"
    ).select(F.col(group).alias("_wl_g"), F.col(ts).alias("_wl_t"), "_wl_cum_end")
    starts = placed.groupBy(group).agg(F.min("_wl_gpos").alias("_wl_start"))
    before = starts.join(
        placed.select(
            F.col("_wl_gpos").alias("_wl_start"), (F.col("_wl_cum") - F.col(value)).alias("_wl_before")
        ),
        "_wl_start",
    ).select(F.col(group).alias("_wl_g2"), "_wl_before")
    joined = placed.join(
        at_end, F.col(group).eqNullSafe(F.col("_wl_g")) & F.col(ts).eqNullSafe(F.col("_wl_t"))
    ).join(before, F.col(group).eqNullSafe(F.col("_wl_g2")))
    return joined.select(*[F.col(c) for c in df.columns], (F.col("_wl_cum_end") - F.col("_wl_before")).alias(out))


def rolling_over_last(
    df: DataFrame,
    pos_col: str,
    n: int,
    aggregates: dict[str, Column],
    block_size: int = 100_000,
) -> DataFrame:
    """Evaluate ``aggregates`` over the frame of the last ``n`` rows by ``pos_col``.

    ``df`` must carry dense 0-based positions (see ``with_global_position``).
    Each aggregate is a window-capable expression such as ``F.avg("x")``; the
    frame is ``rowsBetween(-(n-1), 0)`` in position order.
    """
    if block_size < n:
        block_size = n
    block = F.floor(F.col(pos_col) / block_size)
    own = df.withColumn("_wl_blk", block).withColumn("_wl_copy", F.lit(False))
    tail = (
        df.where(F.pmod(F.col(pos_col), F.lit(block_size)) >= block_size - (n - 1))
        .withColumn("_wl_blk", block + 1)
        .withColumn("_wl_copy", F.lit(True))
    )
    frame = Window.partitionBy("_wl_blk").orderBy(pos_col).rowsBetween(-(n - 1), 0)
    out = own.unionByName(tail).select(
        "*", *[expr.over(frame).alias(name) for name, expr in aggregates.items()]
    )
    return out.where(~F.col("_wl_copy")).drop("_wl_blk", "_wl_copy")
