"""Monitoring over the prediction service log.

The log is text; each useful line carries a marker and one JSON object:
``... ROUTING_DECISION: {...}`` or ``... GROUND_TRUTH: {...}``.  Parsing is a
narrow projection (``from_json`` with a declared schema), so it runs in the
scan stage.  Order-dependent checks (rollback, drift) use global positions and
block windows from ``operators.ordering`` rather than one-partition windows.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayledger.functions.formatting import fixed
from wayledger.operators.ordering import rolling_over_last, with_global_position
from wayledger.operators.percentiles import rank_index_stats
from wayledger.session import new_output_dir
from wayledger.sources.tables import RawTables, files_version

ROUTING, GROUND_TRUTH = "routing", "ground_truth"

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.DoubleType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("raining", T.IntegerType()),
        T.StructField("routed_to_challenger", T.BooleanType()),
        T.StructField("prediction_minutes", T.DoubleType()),
        T.StructField("routing_reason", T.StringType()),
        T.StructField("latency_ms", T.DoubleType()),
        T.StructField("delivery_id", T.StringType()),
        T.StructField("actual_minutes", T.DoubleType()),
        T.StructField("predicted_minutes", T.DoubleType()),
        T.StructField("absolute_error", T.DoubleType()),
    ]
)
ROUTING_FIELDS = [
    "distance_km", "hour_of_day", "raining", "routed_to_challenger", "prediction_minutes",
    "routing_reason", "latency_ms",
]
OUTCOME_FIELDS = ["delivery_id", "actual_minutes", "predicted_minutes", "absolute_error"]

CHALLENGER_VERSION = "challenger_lgbm_v1"
ROLLBACK_WINDOW = 100
ROLLBACK_MAE = 9.5
DRIFT_WINDOW = 100


def judged_lines(lines: DataFrame) -> DataFrame:
    """Add to rows with a ``line`` its ``kind``, ``payload`` and, where it cannot be read, the ``reason``.

    ``kind`` is null for lines that are no records. A record line whose marker is nowhere
    followed by a blank has ``no_payload``; one whose payload is not exactly one JSON object
    has ``bad_json``.
    """
    line = F.col("line")
    kind = F.when(line.contains("ROUTING_DECISION:"), F.lit(ROUTING)).when(
        line.contains("GROUND_TRUTH:"), F.lit(GROUND_TRUTH)
    )
    marker = F.when(F.col("kind") == ROUTING, F.lit("ROUTING_DECISION: ")).otherwise(F.lit("GROUND_TRUTH: "))
    at = F.instr(line, marker)
    payload = F.trim(F.substring(line, at + F.length(marker), 1 << 30))
    staged = lines.withColumn("kind", kind).withColumn("payload", F.when(F.col("kind").isNotNull() & (at > 0), payload))
    # Exactly one JSON object: wrapping it in [...] must give a one-element array.
    one_object = F.col("payload").startswith("{") & (
        F.json_array_length(F.concat(F.lit("["), F.col("payload"), F.lit("]"))) == 1
    )
    reason = F.when(F.col("payload").isNull(), "no_payload").when(~F.coalesce(one_object, F.lit(False)), "bad_json")
    return staged.withColumn("reason", F.when(F.col("kind").isNotNull(), reason))


def record_fields() -> list[Column]:
    """The fields of a judged record line, those of the other kind null."""
    is_routing = F.col("kind") == ROUTING
    fields = [F.col("_j.timestamp").alias("event_ts"), F.col("_j.model_version").alias("model_version")]
    fields += [F.when(is_routing, F.col(f"_j.{f}")).alias(f) for f in ROUTING_FIELDS]
    return fields + [F.when(~is_routing, F.col(f"_j.{f}")).alias(f) for f in OUTCOME_FIELDS]


def parse_log_lines(lines: DataFrame) -> DataFrame:
    """Routing and ground-truth records of ``(line_no, line)`` rows; unreadable lines dropped."""
    readable = judged_lines(lines).where(F.col("kind").isNotNull() & F.col("reason").isNull())
    parsed = readable.withColumn("_j", F.from_json("payload", PAYLOAD_SCHEMA))
    return parsed.select("line_no", "kind", *record_fields())


_PARSED: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}


def parsed_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed records of the service log of ``data_dir``, written to the shared folder once
    for each state of the log and read back by every monitoring query."""
    key, version = (spark.sparkContext.applicationId, data_dir), files_version(spark, data_dir, "service_log")
    if key not in _PARSED or _PARSED[key][0] != version:
        path = os.path.join(new_output_dir(spark, "parsed_log"), "records")
        parse_log_lines(RawTables(spark, data_dir).service_log).write.mode("overwrite").parquet(path)
        _PARSED[key] = version, spark.read.parquet(path)
    return _PARSED[key][1]


def forget_parsed_log(spark: SparkSession, data_dir: str) -> None:
    """Drop the written copy so the next call parses the log file again."""
    _PARSED.pop((spark.sparkContext.applicationId, data_dir), None)


def _model(c: str = "model_version") -> Column:
    return F.coalesce(F.col(c), F.lit("unknown"))


def routing_records(log: DataFrame) -> DataFrame:
    return log.where(F.col("kind") == ROUTING)


def outcome_records_of(log: DataFrame) -> DataFrame:
    return log.where(F.col("kind") == GROUND_TRUTH)


# ---------------------------------------------------------------- dashboard


def traffic_split_from(log: DataFrame) -> DataFrame:
    counts = routing_records(log).groupBy(_model().alias("model_version")).agg(
        F.count(F.lit(1)).alias("predictions")
    )
    total = counts.agg(F.sum("predictions").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        "model_version", "predictions", (F.lit(100.0) * F.col("predictions") / F.col("_t")).alias("share_pct")
    )


def _stats(df: DataFrame, value: str) -> DataFrame:
    values = df.select(_model().alias("model_version"), F.coalesce(F.col(value), F.lit(0.0)).alias("v"))
    return rank_index_stats(values, "model_version", "v").select(
        "model_version", F.col("n").cast("long"), "mean", "p50", "p95", "p99", "min", "max"
    )


def latency_percentiles_from(log: DataFrame) -> DataFrame:
    return _stats(routing_records(log), "latency_ms")


def error_percentiles_from(log: DataFrame) -> DataFrame:
    return _stats(outcome_records_of(log), "absolute_error")


def prediction_bucket(prediction: Column) -> Column:
    b = (F.floor(F.coalesce(prediction, F.lit(0.0)) / 5) * 5).cast("long")
    return F.concat(b.cast("string"), F.lit("-"), (b + 5).cast("string"))


def prediction_distribution_from(log: DataFrame) -> DataFrame:
    counts = routing_records(log).groupBy(prediction_bucket(F.col("prediction_minutes")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("predictions")
    )
    total = counts.agg(F.sum("predictions").alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        "bucket", "predictions", (F.lit(100.0) * F.col("predictions") / F.col("_t")).alias("share_pct")
    )


def monitoring_summary_from(log: DataFrame) -> DataFrame:
    """The whole dashboard as one record of maps (each map has one entry per model or bucket)."""
    totals = log.agg(
        F.count_if(F.col("kind") == ROUTING).alias("total_predictions"),
        F.count_if(F.col("kind") == GROUND_TRUTH).alias("total_ground_truths"),
    )

    def as_map(df: DataFrame, key: str, value: Column, name: str) -> DataFrame:
        entries = F.collect_list(F.struct(F.col(key).alias("k"), value.alias("v")))
        return df.agg(F.map_from_entries(entries).alias(name))

    stat = F.struct(*[F.col(c).cast("double").alias(c) for c in ("mean", "p50", "p95", "p99", "min", "max")])
    parts = [
        totals,
        as_map(traffic_split_from(log), "model_version", F.col("predictions"), "traffic_split"),
        as_map(prediction_distribution_from(log), "bucket", F.col("predictions"), "prediction_distribution"),
        as_map(error_percentiles_from(log), "model_version", stat, "error_by_model"),
        as_map(latency_percentiles_from(log), "model_version", stat, "latency_by_model"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.crossJoin(p)
    return out


def write_monitoring_report(summary: DataFrame, out_dir: str) -> None:
    """Write the one-row summary as a single JSON document."""
    summary.coalesce(1).write.mode("overwrite").json(out_dir)


# ---------------------------------------------------------------- checks


def outcome_error_check_from(log: DataFrame) -> DataFrame:
    gt = outcome_records_of(log)
    recomputed = F.abs(F.col("actual_minutes") - F.col("predicted_minutes"))
    gap = F.abs(F.col("absolute_error") - recomputed)
    return gt.select(
        "line_no", "delivery_id", F.col("absolute_error").alias("logged_error"),
        recomputed.alias("recomputed_error"),
        F.when(F.col("absolute_error").isNotNull() & recomputed.isNotNull(), gap <= 0.0001).alias("consistent"),
    )


def drift_baseline_from(log: DataFrame, start: float | None = None, end: float | None = None) -> DataFrame:
    routing = routing_records(log)
    if start is None:
        bounds = routing.agg(F.min("event_ts").alias("_lo")).select(
            "_lo", (F.col("_lo") + F.lit(604800.0)).alias("_hi")
        )
    else:
        bounds = routing.sparkSession.createDataFrame([(float(start), float(end))], "_lo double, _hi double")
    period = routing.crossJoin(F.broadcast(bounds)).where(
        (F.col("event_ts") >= F.col("_lo")) & (F.col("event_ts") < F.col("_hi"))
    )
    return period.agg(
        F.count(F.lit(1)).alias("n_records"),
        F.avg("distance_km").alias("distance_km_mean"),
        F.avg("hour_of_day").cast("double").alias("hour_of_day_mean"),
    )


def rollback_alerts_from(log: DataFrame, window: int = ROLLBACK_WINDOW, threshold: float = ROLLBACK_MAE) -> DataFrame:
    """One verdict per challenger outcome, in arrival (line_no) order."""
    return rollback_verdicts(placed_challenger_outcomes(log).drop("event_ts"), window, threshold)


def placed_challenger_outcomes(log: DataFrame) -> DataFrame:
    """The challenger's outcomes with an error, and ``_pos``, their 0-based place in arrival order."""
    challenger = outcome_records_of(log).where(
        (F.col("model_version") == CHALLENGER_VERSION) & F.col("absolute_error").isNotNull()
    ).select("line_no", "event_ts", "absolute_error")
    return with_global_position(challenger, [F.col("line_no").asc()], pos_col="_pos")


def rolled_errors(placed: DataFrame, window: int = ROLLBACK_WINDOW, threshold: float = ROLLBACK_MAE) -> DataFrame:
    """Add ``_mae``, the mean error of the last ``window`` outcomes, and whether it calls for rollback."""
    rolled = rolling_over_last(placed, "_pos", window, {"_mae": F.avg("absolute_error")})
    return rolled.withColumn("rollback_triggered", (F.col("_pos") + 1 >= window) & (F.col("_mae") >= threshold))


def rollback_verdicts(placed: DataFrame, window: int = ROLLBACK_WINDOW, threshold: float = ROLLBACK_MAE) -> DataFrame:
    """One verdict per outcome; ``_pos`` is its 0-based place among all outcomes so far."""
    rolled = rolled_errors(placed, window, threshold)
    so_far = F.col("_pos") + 1
    enough = so_far >= window
    mae = F.when(enough, F.col("_mae"))
    triggered = F.col("rollback_triggered")
    text = fixed(F.col("_mae"), 2)
    message = (
        F.when(~enough, F.format_string(f"Insufficient challenger data: %d/{window} deliveries", so_far))
        .when(triggered, F.concat(F.lit("ROLLBACK_TRIGGERED: MAE "), text, F.lit(f"min exceeds {threshold}min threshold")))
        .otherwise(F.concat(F.lit("MAE "), text, F.lit("min within acceptable range")))
    )
    return rolled.select(
        "line_no", so_far.cast("long").alias("records_so_far"), mae.alias("mae_last_100"),
        triggered.alias("rollback_triggered"), message.alias("message"),
    )


def drifted_decisions(
    log: DataFrame,
    baseline_distance: float = 12.5,
    baseline_hour: float = 12.0,
    distance_shift: float = 5.0,
    hour_shift: float = 2.0,
    window: int = DRIFT_WINDOW,
) -> DataFrame:
    """Routing decisions with their place ``_pos`` and ``drift``: 'distance', 'hour' or null.

    Drift means that the mean over the last ``window`` decisions lies further from the baseline
    than the shift; distance comes first.
    """
    routing = routing_records(log).select("line_no", "distance_km", "hour_of_day")
    placed = with_global_position(routing, [F.col("line_no").asc()], pos_col="_pos")
    rolled = rolling_over_last(
        placed, "_pos", window,
        {"_dist": F.avg("distance_km"), "_hour": F.avg("hour_of_day")},
    )
    drift = F.when(F.abs(F.col("_dist") - baseline_distance) > distance_shift, "distance").when(
        F.abs(F.col("_hour") - baseline_hour) > hour_shift, "hour"
    )
    return rolled.withColumn("drift", F.when(F.col("_pos") + 1 >= window, drift))


def drift_alerts_from(
    log: DataFrame,
    baseline_distance: float = 12.5,
    baseline_hour: float = 12.0,
    distance_shift: float = 5.0,
    hour_shift: float = 2.0,
    window: int = DRIFT_WINDOW,
) -> DataFrame:
    """One drift verdict per routing decision over the last ``window`` decisions."""
    rolled = drifted_decisions(log, baseline_distance, baseline_hour, distance_shift, hour_shift, window)
    enough = F.col("_pos") + 1 >= window
    d_shift = F.abs(F.col("_dist") - baseline_distance)
    h_shift = F.abs(F.col("_hour") - baseline_hour)
    dist_hit = F.col("drift").eqNullSafe("distance")
    hour_hit = F.col("drift").eqNullSafe("hour")
    message = (
        F.when(~enough, F.lit("Insufficient logs for drift check"))
        .when(
            dist_hit,
            F.concat(
                F.lit("DRIFT_DETECTED (distance): mean "), fixed(F.col("_dist"), 1),
                F.lit(f"km vs baseline {baseline_distance:.1f}km (shift: "), fixed(d_shift, 1), F.lit("km)"),
            ),
        )
        .when(
            hour_hit,
            F.concat(
                F.lit("DRIFT_DETECTED (hour): mean "), fixed(F.col("_hour"), 1),
                F.lit(f"h vs baseline {baseline_hour:.1f}h (shift: "), fixed(h_shift, 1), F.lit("h)"),
            ),
        )
        .otherwise(F.lit("No significant drift detected"))
    )
    return rolled.select("line_no", (dist_hit | hour_hit).alias("drift_detected"), message.alias("message"))


def _event_date(col: str = "event_ts"):
    # Epoch seconds to the UTC calendar date, independent of the session zone.
    return F.to_date(F.timestamp_add("MICROSECOND", (F.col(col) * 1_000_000).cast("long"),
                                     F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")))


def daily_model_error_from(log: DataFrame) -> DataFrame:
    """Per model version and UTC day of the outcome: outcomes with an error, MAE, share above 10 min."""
    gt = outcome_records_of(log).where(F.col("absolute_error").isNotNull() & F.col("event_ts").isNotNull())
    return gt.groupBy(_model().alias("model_version"), _event_date().alias("day")).agg(
        F.count(F.lit(1)).alias("outcomes"),
        F.avg("absolute_error").alias("mae"),
        (F.lit(100.0) * F.count_if(F.col("absolute_error") > 10) / F.count(F.lit(1))).alias("pct_over_10"),
    )


def daily_request_profile_from(log: DataFrame) -> DataFrame:
    """Per UTC day of the decision: decisions, mean distance and hour, share routed to the challenger."""
    routing = routing_records(log).where(F.col("event_ts").isNotNull())
    return routing.groupBy(_event_date().alias("day")).agg(
        F.count(F.lit(1)).alias("decisions"),
        F.avg("distance_km").alias("distance_km_mean"),
        F.avg("hour_of_day").alias("hour_of_day_mean"),
        (F.lit(100.0) * F.count_if(F.col("routed_to_challenger")) / F.count(F.lit(1))).alias("challenger_share_pct"),
    )


# ---------------------------------------------------------------- queries


def parse_service_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing and ground-truth records extracted from the service log."""
    return parsed_log(spark, data_dir)


def traffic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing decisions per model version and their share."""
    return traffic_split_from(parsed_log(spark, data_dir))


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latency mean/min/max and rank-index p50/p95/p99 per model version."""
    return latency_percentiles_from(parsed_log(spark, data_dir))


def error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome absolute-error statistics per model version."""
    return error_percentiles_from(parsed_log(spark, data_dir))


def prediction_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routing decisions per five-minute predicted-time bucket."""
    return prediction_distribution_from(parsed_log(spark, data_dir))


def monitoring_summary(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole dashboard report as one record; also written as one JSON document."""
    summary = monitoring_summary_from(parsed_log(spark, data_dir))
    target = out_dir or os.path.join(new_output_dir(spark, "monitoring_summary"), "report")
    write_monitoring_report(summary, target)
    return spark.read.schema(summary.schema).json(target)


def outcome_error_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged absolute error versus |actual - predicted| per outcome record."""
    return outcome_error_check_from(parsed_log(spark, data_dir))


def drift_baseline(spark: SparkSession, data_dir: str, start: float | None = None, end: float | None = None) -> DataFrame:
    """Mean request distance and hour over a reference period of routing records."""
    return drift_baseline_from(parsed_log(spark, data_dir), start, end)


def rollback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rollback verdict after each challenger outcome (last-100 MAE against 9.5 min)."""
    return rollback_alerts_from(parsed_log(spark, data_dir))


def daily_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily outcome error per model version: finds days of poor predictions."""
    return daily_model_error_from(parsed_log(spark, data_dir))


def daily_request_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily request profile: finds days whose inputs drift from the usual mix."""
    return daily_request_profile_from(parsed_log(spark, data_dir))


def drift_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input-drift verdict after each routing decision (last 100 against the baseline)."""
    return drift_alerts_from(parsed_log(spark, data_dir))


# ---------------------------------------------------------------- SQL cross-checks (DuckDB)


def _json_field(name: str, kind: str) -> str:
    path = f"'$.{name}'"
    if kind == "double":
        return f"CASE WHEN json_type(p, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(json_extract(p, {path}) AS DOUBLE) END"
    if kind == "int":
        return f"CASE WHEN json_type(p, {path}) IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(p, {path}) AS INTEGER) END"
    if kind == "bool":
        return f"CASE WHEN json_type(p, {path}) = 'BOOLEAN' THEN CAST(json_extract(p, {path}) AS BOOLEAN) END"
    return f"CASE WHEN json_type(p, {path}) = 'VARCHAR' THEN json_extract_string(p, {path}) END"


_ROUTING_KINDS = {
    "distance_km": "double", "hour_of_day": "int", "raining": "int", "routed_to_challenger": "bool",
    "prediction_minutes": "double", "routing_reason": "string", "latency_ms": "double",
}
_OUTCOME_KINDS = {"delivery_id": "string", "actual_minutes": "double", "predicted_minutes": "double", "absolute_error": "double"}

PARSED_LOG_CTE = """
WITH k AS (
  SELECT line_no, line,
         CASE WHEN contains(line, 'ROUTING_DECISION:') THEN 'routing'
              WHEN contains(line, 'GROUND_TRUTH:') THEN 'ground_truth' END AS kind
  FROM service_log
), m AS (
  SELECT *, CASE kind WHEN 'routing' THEN 'ROUTING_DECISION: ' ELSE 'GROUND_TRUTH: ' END AS marker FROM k
  WHERE kind IS NOT NULL
), pl AS (
  SELECT line_no, kind, trim(substr(line, strpos(line, marker) + length(marker))) AS p
  FROM m WHERE strpos(line, marker) > 0
), log AS (
  SELECT line_no, kind, """ + _json_field("timestamp", "double") + """ AS event_ts,
         """ + _json_field("model_version", "string") + """ AS model_version,
         """ + ",\n         ".join(
    f"CASE WHEN kind = 'routing' THEN {_json_field(n, t)} END AS {n}" for n, t in _ROUTING_KINDS.items()
) + """,
         """ + ",\n         ".join(
    f"CASE WHEN kind = 'ground_truth' THEN {_json_field(n, t)} END AS {n}" for n, t in _OUTCOME_KINDS.items()
) + """
  FROM pl WHERE starts_with(p, '{') AND json_valid(p)
), r AS (SELECT *, coalesce(model_version, 'unknown') AS mv FROM log WHERE kind = 'routing')
, g AS (SELECT *, coalesce(model_version, 'unknown') AS mv FROM log WHERE kind = 'ground_truth')
"""


def _rank_stats_sql(source: str, value: str) -> str:
    return PARSED_LOG_CTE + f"""
, v AS (SELECT mv, list_sort(list(coalesce({value}, 0.0))) AS xs FROM {source} GROUP BY mv)
SELECT mv AS model_version, len(xs) AS n, list_avg(xs) AS mean,
       xs[CAST(floor(len(xs) * 0.50) AS BIGINT) + 1] AS p50,
       xs[CAST(floor(len(xs) * 0.95) AS BIGINT) + 1] AS p95,
       xs[CAST(floor(len(xs) * 0.99) AS BIGINT) + 1] AS p99,
       xs[1] AS min, xs[len(xs)] AS max
FROM v
"""


PARSE_SERVICE_LOG_SQL = PARSED_LOG_CTE + "SELECT * FROM log"
TRAFFIC_SPLIT_SQL = PARSED_LOG_CTE + """
SELECT mv AS model_version, count(*) AS predictions, 100.0 * count(*) / (SELECT count(*) FROM r) AS share_pct
FROM r GROUP BY mv
"""
LATENCY_PERCENTILES_SQL = _rank_stats_sql("r", "latency_ms")
ERROR_PERCENTILES_SQL = _rank_stats_sql("g", "absolute_error")
PREDICTION_DISTRIBUTION_SQL = PARSED_LOG_CTE + """
, b AS (SELECT CAST(floor(coalesce(prediction_minutes, 0.0) / 5) * 5 AS BIGINT) AS b FROM r)
SELECT CAST(b AS VARCHAR) || '-' || CAST(b + 5 AS VARCHAR) AS bucket, count(*) AS predictions,
       100.0 * count(*) / (SELECT count(*) FROM r) AS share_pct
FROM b GROUP BY b
"""
OUTCOME_ERROR_CHECK_SQL = PARSED_LOG_CTE + """
SELECT line_no, delivery_id, absolute_error AS logged_error, abs(actual_minutes - predicted_minutes) AS recomputed_error,
       CASE WHEN absolute_error IS NOT NULL AND abs(actual_minutes - predicted_minutes) IS NOT NULL
            THEN abs(absolute_error - abs(actual_minutes - predicted_minutes)) <= 0.0001 END AS consistent
FROM g
"""
DRIFT_BASELINE_SQL = PARSED_LOG_CTE + """
, lo AS (SELECT min(event_ts) AS t0 FROM r)
SELECT count(*) AS n_records, avg(distance_km) AS distance_km_mean, CAST(avg(hour_of_day) AS DOUBLE) AS hour_of_day_mean
FROM r, lo WHERE event_ts >= t0 AND event_ts < t0 + 604800
"""
ROLLBACK_ALERTS_SQL = PARSED_LOG_CTE + """
, c AS (
  SELECT line_no, row_number() OVER (ORDER BY line_no) AS k,
         avg(absolute_error) OVER (ORDER BY line_no ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS mae
  FROM g WHERE model_version = 'challenger_lgbm_v1' AND absolute_error IS NOT NULL
)
SELECT line_no, k AS records_so_far, CASE WHEN k >= 100 THEN mae END AS mae_last_100,
       k >= 100 AND mae >= 9.5 AS rollback_triggered,
       CASE WHEN k < 100 THEN printf('Insufficient challenger data: %d/100 deliveries', k)
            WHEN mae >= 9.5 THEN printf('ROLLBACK_TRIGGERED: MAE %.2fmin exceeds 9.5min threshold', mae)
            ELSE printf('MAE %.2fmin within acceptable range', mae) END AS message
FROM c
"""
DRIFT_ALERTS_SQL = PARSED_LOG_CTE + """
, w AS (
  SELECT line_no, row_number() OVER (ORDER BY line_no) AS k,
         avg(distance_km) OVER (ORDER BY line_no ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS d,
         avg(hour_of_day) OVER (ORDER BY line_no ROWS BETWEEN 99 PRECEDING AND CURRENT ROW) AS h
  FROM r
), f AS (
  SELECT *, k >= 100 AND d IS NOT NULL AND abs(d - 12.5) > 5.0 AS dh,
            k >= 100 AND h IS NOT NULL AND abs(h - 12.0) > 2.0 AS hh
  FROM w
)
SELECT line_no, dh OR hh AS drift_detected,
       CASE WHEN k < 100 THEN 'Insufficient logs for drift check'
            WHEN dh THEN printf('DRIFT_DETECTED (distance): mean %.1fkm vs baseline 12.5km (shift: %.1fkm)', d, abs(d - 12.5))
            WHEN hh THEN printf('DRIFT_DETECTED (hour): mean %.1fh vs baseline 12.0h (shift: %.1fh)', h, abs(h - 12.0))
            ELSE 'No significant drift detected' END AS message
FROM f
"""
DAILY_MODEL_ERROR_SQL = PARSED_LOG_CTE + """
SELECT mv AS model_version, CAST(to_timestamp(event_ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS outcomes,
       avg(absolute_error) AS mae, 100.0 * count(*) FILTER (WHERE absolute_error > 10) / count(*) AS pct_over_10
FROM g WHERE absolute_error IS NOT NULL AND event_ts IS NOT NULL GROUP BY 1, 2
"""
DAILY_REQUEST_PROFILE_SQL = PARSED_LOG_CTE + """
SELECT CAST(to_timestamp(event_ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS decisions,
       avg(distance_km) AS distance_km_mean, avg(hour_of_day) AS hour_of_day_mean,
       100.0 * count(*) FILTER (WHERE routed_to_challenger) / count(*) AS challenger_share_pct
FROM r WHERE event_ts IS NOT NULL GROUP BY 1
"""
