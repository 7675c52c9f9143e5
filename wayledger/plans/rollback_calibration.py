"""How often the rollback rule fires, and how often it would by chance alone.

The rule compares the mean error of the challenger's last outcomes with a threshold. Its alarms
are counted for several windows and thresholds. The chance alarm is the probability that the mean
of as many errors, drawn independently from all errors, reaches the threshold: errors in a bad
spell come together, so the rule should fire more often than that.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.ordering import rolling_over_last
from wayledger.plans.service_log import parsed_log, placed_challenger_outcomes

WINDOWS = (50, 100, 200)
THRESHOLDS = (8.5, 9.0, 9.5, 10.0, 10.5)
#: Minutes between two neighbouring values of the error distribution.
STEP = 0.01


def _sum_of_two(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """Distribution of the sum of two independent values, as far as it stays below ``size``."""
    length = 1 << (2 * size - 1).bit_length()
    return np.fft.irfft(np.fft.rfft(a[:size], length) * np.fft.rfft(b[:size], length), length)[:size]


def chance_of_reaching(shares: np.ndarray, window: int, thresholds: Sequence[float]) -> list[float]:
    """Probability that the mean of ``window`` draws reaches each threshold.

    ``shares[i]`` is the probability of the error ``i * STEP``. Sums at or above the highest
    threshold need no telling apart, so longer errors may be missing from ``shares``.
    """
    needed = [math.ceil(t * window / STEP - 1e-6) for t in thresholds]
    size = max(*needed, 1)
    total, power, left = None, np.pad(shares[:size], (0, max(size - len(shares), 0))), window
    while left:
        if left & 1:
            total = power if total is None else _sum_of_two(total, power, size)
        if left := left >> 1:
            power = _sum_of_two(power, power, size)
    return [float(min(max(1 - total[:n].sum(), 0), 1)) for n in needed]


def _chance_alarms(errors: DataFrame, windows: Sequence[int], thresholds: Sequence[float]) -> DataFrame:
    """``chance_alarm_pct`` for each window and threshold; no rows without errors."""
    top = math.ceil(max(windows) * max(thresholds) / STEP)
    place = F.least(F.col("absolute_error") / STEP, F.lit(float(top)))
    # An error between two places counts partly for each, which keeps its mean.
    upper = place - F.floor(place)
    parts = F.array(
        F.struct(F.floor(place).alias("place"), (1 - upper).alias("part")),
        F.struct((F.floor(place) + 1).alias("place"), upper.alias("part")),
    )
    weights = errors.select(F.inline(parts)).groupBy("place").agg(F.sum("part").alias("part"))

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shares = np.zeros(top + 2)
        for batch in batches:
            shares[batch["place"].to_numpy()] += batch["part"].to_numpy()
        if shares.any():
            shares /= shares.sum()
            for window in windows:
                chances = chance_of_reaching(shares, window, thresholds)
                yield pd.DataFrame({"window_size": window, "threshold": thresholds, "chance_alarm_pct": 100 * np.array(chances)})

    # However long the log, there are at most top + 2 places: one task takes them all.
    return weights.repartition(1).mapInPandas(work, "window_size int, threshold double, chance_alarm_pct double")


def rule_calibration(
    log: DataFrame, windows: Sequence[int] = WINDOWS, thresholds: Sequence[float] = THRESHOLDS
) -> DataFrame:
    """Checks, share of alarms and chance alarms of the rollback rule for each window and threshold."""
    placed = placed_challenger_outcomes(log)
    counted = []
    for window in windows:
        rolled = rolling_over_last(placed, "_pos", window, {"_mae": F.avg("absolute_error")})
        alarms = F.array(*[
            F.struct(F.lit(float(t)).alias("threshold"), F.count_if(F.col("_mae") >= t).alias("alarms")) for t in thresholds
        ])
        full = rolled.where(F.col("_pos") + 1 >= window).agg(F.count(F.lit(1)).alias("checks"), alarms.alias("by_threshold"))
        counted.append(full.select(F.lit(window).alias("window_size"), "checks", F.inline("by_threshold")))
    rows = reduce(DataFrame.unionByName, counted)
    chances = _chance_alarms(placed.select("absolute_error"), windows, thresholds)
    return rows.join(chances, ["window_size", "threshold"], "left").select(
        "window_size", "threshold", "checks",
        F.when(F.col("checks") > 0, 100.0 * F.col("alarms") / F.col("checks")).alias("alarm_pct"),
        "chance_alarm_pct",
    )


def rollback_rule_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollback rule's alarms on the service log against those expected by chance."""
    return rule_calibration(parsed_log(spark, data_dir))
