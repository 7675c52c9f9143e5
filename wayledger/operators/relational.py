"""Relational helpers: first row per key, checked join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_ROWCOUNT_ERROR = "Merge resulted in a different number of rows than expected."


class MergeCardinalityError(ValueError):
    """A left join would repeat left rows."""


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that is smallest in ``order`` (ascending).

    Runs as one aggregation (``min`` over a struct led by the order columns),
    so it reduces map-side before the shuffle and never sorts a whole key
    group into one task.  Order columns must not be null.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_wl_first")
    return df.groupBy(*keys).agg(best).select(*keys, "_wl_first.*").select(*df.columns)


def checked_left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join that fails when any left row would match two or more right rows.

    Only right keys that occur on the left are checked (a semi join first), so
    duplicates among unused right keys do not matter, and the big join itself is
    never counted.
    """
    used = right.join(left.select(key).where(F.col(key).isNotNull()).distinct(), key, "left_semi")
    repeated = used.groupBy(key).count().where(F.col("count") > 1)
    if repeated.limit(1).count() > 0:
        raise MergeCardinalityError(MERGE_ROWCOUNT_ERROR)
    return left.join(right, key, "left")


def failed_rules(rules: dict[str, object]) -> object:
    """Sorted array of the names of rules whose condition is true (null counts as pass)."""
    flagged = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules.items()]
    return F.array_sort(F.array_compact(F.array(*flagged)))
