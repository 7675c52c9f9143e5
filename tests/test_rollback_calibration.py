"""Alarms of the rollback rule by count and by chance, on errors made up for the test."""

import math

import numpy as np
import pytest

from wayledger.plans.rollback_calibration import STEP, chance_of_reaching, rule_calibration
from wayledger.plans.service_log import parsed_log, rollback_alerts

OUTCOMES = "line_no long, kind string, event_ts double, model_version string, absolute_error double"


def _log(spark, errors):
    return spark.createDataFrame([(i, "ground_truth", 0.0, "challenger_lgbm_v1", e) for i, e in enumerate(errors)], OUTCOMES)


def test_chance_equals_the_binomial_distribution():
    shares = np.zeros(2001)
    shares[0], shares[int(20 / STEP)] = 0.6, 0.4
    found = chance_of_reaching(shares, 50, (7.0, 8.0, 9.2))
    for threshold, chance in zip((7.0, 8.0, 9.2), found, strict=True):
        least = math.ceil(threshold * 50 / 20 - 1e-9)
        assert chance == pytest.approx(sum(math.comb(50, k) * 0.4**k * 0.6 ** (50 - k) for k in range(least, 51)))


def test_alarms_equal_plain_windows(spark):
    rng = np.random.default_rng(2)
    errors = [float(e) for e in np.round(rng.gamma(2, 4.5, 130), 4)] + [5000.0]
    found = {(r.window_size, r.threshold): r for r in rule_calibration(_log(spark, [*errors, None]), (20, 60, 500), (8.5, 9.5)).collect()}
    assert len(found) == 6
    for (window, threshold), r in found.items():
        means = [np.mean(errors[i : i + window]) for i in range(len(errors) - window + 1)]
        assert r.checks == len(means)
        assert r.alarm_pct == (pytest.approx(100 * np.mean(np.array(means) >= threshold)) if means else None)
        drawn = rng.choice(errors, (20_000, window)).mean(1) >= threshold
        assert r.chance_alarm_pct == pytest.approx(100 * drawn.mean(), abs=2)


def test_without_errors_all_rows_stay(spark):
    rows = rule_calibration(_log(spark, [None])).collect()
    assert len(rows) == 15 and all(tuple(r)[2:] == (0, None, None) for r in rows)


def test_usual_rule_agrees_with_its_alerts(spark, odd_dir):
    alerts = rollback_alerts(spark, odd_dir).where("records_so_far >= 100")
    rule = rule_calibration(parsed_log(spark, odd_dir)).where("window_size = 100 and threshold = 9.5").first()
    assert rule.checks == alerts.count()
    if rule.checks:
        assert rule.alarm_pct == pytest.approx(100 * alerts.where("rollback_triggered").count() / rule.checks)
