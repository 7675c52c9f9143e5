"""Compares the inputs of the delivery-time model between the training period and the holdout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.ordering import rolling_over_last, with_global_position
from wayledger.plans.deliveries import CLEAN_DELIVERIES_CTE, chronological_split_from, delivery_tables
from wayledger.plans.training import CATEGORICAL_FEATURES, NUMERIC_FEATURES, feature_frame

#: Distance from which an input counts as drifted.
DRIFT_DISTANCE = 0.1


def _percent(part, whole):
    return F.when(whole > 0, 100.0 * part / whole)


def _value_counts(parts: DataFrame) -> DataFrame:
    """Rows of each part for each value of each feature: one pass, counted before any shuffle."""
    values = [
        F.struct(
            F.lit(name).alias("feature"),
            # What is no number counts as missing.
            (F.nanvl(F.col(name), F.lit(None)) if name in NUMERIC_FEATURES else F.lit(None)).cast("double").alias("number"),
            (F.lit(None) if name in NUMERIC_FEATURES else F.col(name)).cast("string").alias("text"),
        )
        for name in NUMERIC_FEATURES + CATEGORICAL_FEATURES
    ]
    return parts.select("split", F.inline(F.array(*values))).groupBy("feature", "number", "text").agg(
        F.count_if(F.col("split") == "train").alias("history"), F.count_if(F.col("split") == "test").alias("holdout")
    )


def _numeric_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Area between both distribution functions in history deviations, for each numeric feature.

    One running sum serves all features: the shares of both parts cancel out over a feature's
    values, so the sum is back at zero where the next feature starts.
    """
    known = counts.join(F.broadcast(totals.where("n_history > 0 and n_holdout > 0")), "feature").where("number is not null")
    shares = known.withColumn("ahead", F.col("history") / F.col("n_history") - F.col("holdout") / F.col("n_holdout"))
    placed = with_global_position(shares, [F.col("feature"), F.col("number")], "pos", running=("ahead", "gap"))
    stepped = rolling_over_last(placed, "pos", 2, {"lower": F.first(F.struct("feature", "number", "gap"))})
    step = F.when(F.col("lower.feature") == F.col("feature"), F.abs("lower.gap") * (F.col("number") - F.col("lower.number")))
    variance = F.sum(F.col("history") * F.pow(F.col("number") - F.col("mean"), 2)) / F.first("n_history")
    in_history = F.when(F.col("history") > 0, F.col("number"))
    # Equal values have no deviation, whatever rounding makes of their mean.
    differ = F.min(in_history) < F.max(in_history)
    return stepped.groupBy("feature").agg(F.when(differ, F.sum(step) / F.sqrt(variance)).alias("distance"))


def _categorical_distances(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Jensen-Shannon distance between the shares of both parts, for each categorical feature."""
    known = counts.join(F.broadcast(totals.where("n_history > 0 and n_holdout > 0")), "feature").where("text is not null")
    p, q = F.col("history") / F.col("n_history"), F.col("holdout") / F.col("n_holdout")

    def part(share):
        return F.when(share > 0, share * F.log(2 * share / (p + q))).otherwise(0.0)

    divergence = F.sum(part(p) + part(q)) / 2
    return known.groupBy("feature").agg(F.sqrt(F.greatest(divergence, F.lit(0.0))).alias("distance"))


def input_drift_from(parts: DataFrame, threshold: float = DRIFT_DISTANCE) -> DataFrame:
    """One row per model input: missing and never-seen values, and the distance between both parts.

    ``parts`` holds the features and ``split``, 'train' or 'test'. Missing values count in the
    missing percentages only. A part without values gives null percentages and a null distance.
    """
    spark = parts.sparkSession
    kinds = [(f, "numeric") for f in NUMERIC_FEATURES] + [(f, "categorical") for f in CATEGORICAL_FEATURES]
    counts = _value_counts(parts)
    present = F.col("number").isNotNull() | F.col("text").isNotNull()

    def total(part: str, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col(part))), F.lit(0))

    # One row per feature.
    totals = counts.groupBy("feature").agg(
        total("history").alias("history_rows"), total("holdout").alias("holdout_rows"),
        total("history", present).alias("n_history"), total("holdout", present).alias("n_holdout"),
        total("holdout", present & (F.col("history") == 0)).alias("n_new"),
        (F.sum(F.col("number") * F.col("history")) / F.sum(F.when(present, F.col("history")))).alias("mean"),
    )
    distances = _numeric_distances(counts, totals).unionByName(_categorical_distances(counts, totals))
    report = spark.createDataFrame(kinds, "feature string, kind string").join(totals, "feature", "left").join(distances, "feature", "left")
    return report.select(
        "feature", "kind",
        _percent(F.col("history_rows") - F.col("n_history"), F.col("history_rows")).alias("history_missing_pct"),
        _percent(F.col("holdout_rows") - F.col("n_holdout"), F.col("holdout_rows")).alias("holdout_missing_pct"),
        F.when(F.col("kind") == "categorical", _percent(F.col("n_new"), F.col("n_holdout"))).alias("new_value_pct"),
        "distance",
        F.coalesce(F.col("distance") >= threshold, F.lit(False)).alias("drifted"),
    )


def input_drift_report(spark: SparkSession, data_dir: str, threshold: float = DRIFT_DISTANCE) -> DataFrame:
    """Shifted, missing or never-seen values of all model inputs, later deliveries against earlier ones.

    Live monitoring watches the mean distance and hour only; this report covers every input.
    """
    tables = delivery_tables(spark, data_dir)
    split = chronological_split_from(tables.clean).select("delivery_id", "split")
    return input_drift_from(feature_frame(tables.enriched.join(split, "delivery_id"), keep=("split",)), threshold)


def _drift_sql() -> str:
    """The same report as one DuckDB query over the raw tables."""
    joined = "FROM enriched e JOIN split s USING (delivery_id)"
    numbers = {f: "hour(e.requested_at)" if f == "hour_of_day" else f"e.{f}" for f in NUMERIC_FEATURES}
    values = "\nUNION ALL\n".join([
        *[f"SELECT '{f}' AS feature, 'numeric' AS kind, s.split, CAST({x} AS DOUBLE) AS x, NULL AS t {joined}" for f, x in numbers.items()],
        *[f"SELECT '{f}', 'categorical', s.split, NULL, CAST(e.{f} AS VARCHAR) {joined}" for f in CATEGORICAL_FEATURES],
    ])
    return CLEAN_DELIVERIES_CTE + f""", v AS ({values}), counts AS (
  SELECT feature, kind, x, t, count(*) FILTER (split = 'train') AS h, count(*) FILTER (split = 'test') AS r FROM v GROUP BY ALL
), n AS (
  SELECT feature, kind, sum(h) AS h_all, sum(r) AS r_all,
         sum(h) FILTER (coalesce(CAST(x AS VARCHAR), t) IS NOT NULL) AS nh,
         sum(r) FILTER (coalesce(CAST(x AS VARCHAR), t) IS NOT NULL) AS nr,
         sum(r) FILTER (t IS NOT NULL AND h = 0) AS unseen
  FROM counts GROUP BY ALL
), steps AS (
  SELECT feature, (lead(x) OVER w - x) * abs(sum(h) OVER w / nh - sum(r) OVER w / nr) AS area
  FROM counts JOIN n USING (feature) WHERE x IS NOT NULL
  WINDOW w AS (PARTITION BY feature ORDER BY x)
), d AS (
  SELECT feature, sum(area) / (SELECT nullif(stddev_pop(x), 0) FROM v WHERE v.feature = steps.feature AND split = 'train') AS distance
  FROM steps GROUP BY feature
  UNION ALL
  SELECT feature, sqrt(sum(CASE WHEN h > 0 THEN h / nh * ln(2 * (h / nh) / (h / nh + r / nr)) ELSE 0 END
                         + CASE WHEN r > 0 THEN r / nr * ln(2 * (r / nr) / (h / nh + r / nr)) ELSE 0 END) / 2)
  FROM counts JOIN n USING (feature) WHERE t IS NOT NULL GROUP BY feature
)
SELECT feature, kind, 100.0 * (h_all - coalesce(nh, 0)) / h_all AS history_missing_pct,
       100.0 * (r_all - coalesce(nr, 0)) / r_all AS holdout_missing_pct,
       CASE WHEN kind = 'categorical' THEN 100.0 * coalesce(unseen, 0) / nr END AS new_value_pct,
       distance, coalesce(distance >= {DRIFT_DISTANCE}, FALSE) AS drifted
FROM n LEFT JOIN d USING (feature)
"""


INPUT_DRIFT_SQL = _drift_sql()
