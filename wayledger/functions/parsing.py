"""Column expressions for the cleaning rules shared by every job.

All rules are plain Catalyst expressions (regex, split, arithmetic date
checks and decimal casts), so they stay inside whole-stage code generation and
need no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text layouts accepted by the timestamp rule.  ISO: yyyy-MM-dd with an
# optional ' HH:mm', ' HH:mm:ss' or 'THH:mm:ss'; slash: M/d/yyyy (month or
# day first) with an optional ' H:mm' or ' H:mm:ss'.
_ISO = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}(:[0-9]{2})?|T[0-9]{2}:[0-9]{2}:[0-9]{2})?$"
_SLASH = "^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
_DIGITS = "^[0-9]+$"
# Largest whole second a timestamp can hold (microseconds in 64 bits).
_MAX_EPOCH_SECONDS = 9223372036854
# Days per month, January to December, in a common year.
_MONTH_DAYS = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def _checked_ts_sql(y: str, mo: str, d: str, h: str, mi: str, s: str) -> str:
    """SQL for the timestamp of valid calendar parts, else null.  Validity is
    checked arithmetically, so invalid text never raises inside the engine."""
    days = ", ".join(str(n) for n in _MONTH_DAYS)
    leap = f"(({y} % 4 = 0 AND {y} % 100 <> 0) OR {y} % 400 = 0)"
    month_days = f"(element_at(array({days}), {mo}) + CASE WHEN {mo} = 2 AND {leap} THEN 1 ELSE 0 END)"
    return (
        f"CASE WHEN {y} BETWEEN 1 AND 9999 AND {mo} BETWEEN 1 AND 12 AND {d} >= 1 AND {d} <= {month_days}"
        f" AND {h} BETWEEN 0 AND 23 AND {mi} BETWEEN 0 AND 59 AND {s} BETWEEN 0 AND 59"
        f" THEN make_timestamp_ntz({y}, {mo}, {d}, {h}, {mi}, {s}) END"
    )


def with_timestamp(df: DataFrame, src: str, out: str, bad: str | None = None) -> DataFrame:
    """Add ``out`` (timestamp_ntz) read from the text column ``src`` by the rule below,
    and optionally ``bad``, true when non-empty text cannot be read.

    Rule: surrounding blanks trimmed; null or empty -> null (not flagged);
    all digits -> that many seconds after 1970-01-01 00:00:00;
    ``yyyy-MM-dd[ HH:mm[:ss]|THH:mm:ss]``; ``M/d/yyyy[ H:mm[:ss]]`` read month
    first, day first when month first is no valid date; anything else -> null
    and flagged.  No time of day means midnight.

    The text is trimmed and split into its numbers once, in their own
    projection steps, so each row is scanned a fixed number of times and the
    generated code stays small.
    """
    tmp = f"_wl_{out}"
    text, parts = f"`{tmp}_text`", f"`{tmp}_parts`"
    nums = [f"{tmp}_{i}" for i in range(6)]
    staged = df.withColumn(f"{tmp}_text", F.expr(f"trim(CAST(`{src}` AS STRING))"))
    staged = staged.withColumn(
        f"{tmp}_parts",
        F.expr(f"CASE WHEN {text} RLIKE '{_ISO}' OR {text} RLIKE '{_SLASH}' THEN split({text}, '[^0-9]+') END"),
    )
    staged = staged.withColumns(
        {n: F.expr(f"TRY_CAST(try_element_at({parts}, {i + 1}) AS INT)") for i, n in enumerate(nums)}
    )
    a, b, c = (f"`{n}`" for n in nums[:3])
    h, mi, s = (f"coalesce(`{n}`, 0)" for n in nums[3:])
    seconds = f"CASE WHEN length(trim(LEADING '0' FROM {text})) <= 13 THEN CAST({text} AS BIGINT) END"
    parsed = f"""
        CASE
          WHEN {text} IS NULL OR {text} = '' THEN CAST(NULL AS TIMESTAMP_NTZ)
          WHEN {text} RLIKE '{_DIGITS}' THEN
            CASE WHEN {seconds} <= {_MAX_EPOCH_SECONDS}
                 THEN timestampadd(SECOND, {seconds}, TIMESTAMP_NTZ'1970-01-01 00:00:00') END
          WHEN {text} RLIKE '{_ISO}' THEN {_checked_ts_sql(a, b, c, h, mi, s)}
          WHEN {text} RLIKE '{_SLASH}' THEN coalesce({_checked_ts_sql(c, a, b, h, mi, s)},
                                                    {_checked_ts_sql(c, b, a, h, mi, s)})
        END"""
    staged = staged.withColumn(out, F.expr(parsed))
    if bad:
        staged = staged.withColumn(bad, F.expr(f"NOT ({text} IS NULL OR {text} = '') AND `{out}` IS NULL"))
    return staged.drop(f"{tmp}_text", f"{tmp}_parts", *nums)


def parse_money(raw: Column) -> tuple[Column, Column]:
    """Read money text as ``decimal(18,2)``; return ``(amount, is_unparseable)``.

    Rule: null -> 0.00; keep only digits, '.' and '-'; nothing left -> 0.00;
    a decimal number (optional leading minus, digits, at most one point with
    digits on both sides) -> that number rounded half up to cents; anything
    else -> null and flagged.  Negative amounts are not flagged here.
    """
    text = raw.cast("string")
    kept = F.regexp_replace(text, r"[^0-9.\-]", "")
    number = F.when(kept.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), kept.try_cast("decimal(18,2)"))
    zero = F.lit(0).cast("decimal(18,2)")
    amount = F.when(text.isNull() | (kept == ""), zero).otherwise(number)
    bad = text.isNotNull() & (kept != "") & number.isNull()
    return amount, bad


def truthy_flag(raw: Column) -> Column:
    """Yes/no text as 1/0: upper-cased (not trimmed) TRUE/YES/1 -> 1, FALSE/NO/0 -> 0, else null."""
    up = F.upper(raw.cast("string"))
    return (
        F.when(up.isin("TRUE", "YES", "1"), F.lit(1))
        .when(up.isin("FALSE", "NO", "0"), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def status_is(status: Column, value: str) -> Column:
    """Status comparison used by the analytics: trimmed, case ignored."""
    return F.lower(F.trim(status)) == value
