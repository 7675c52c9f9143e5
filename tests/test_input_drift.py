"""Distances between the values of two periods, on rows made up for the test."""

import math

from wayledger.plans.input_drift import input_drift_from
from wayledger.plans.training import CATEGORICAL_FEATURES, NUMERIC_FEATURES

SCHEMA = ", ".join(["split string", *[f"{f} double" for f in NUMERIC_FEATURES], *[f"{f} string" for f in CATEGORICAL_FEATURES]])
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]


def _report(spark, rows):
    frame = spark.createDataFrame([tuple(r.get(c) for c in NAMES) for r in rows], SCHEMA)
    found = {r.feature: r for r in input_drift_from(frame).collect()}
    assert sorted(found) == sorted(NUMERIC_FEATURES + CATEGORICAL_FEATURES)
    return found


def test_distances_by_hand(spark):
    history = [
        {"distance_km": 0.0, "raining": 0.1, "vehicle": "car", "package_type": "food"},
        {"distance_km": 2.0, "raining": 0.1, "vehicle": "car", "package_type": "food"},
        {"distance_km": None, "raining": 0.1, "vehicle": "van"},
        {"distance_km": math.nan, "vehicle": "van", "home_zone": "x"},
    ]
    holdout = [{"distance_km": 3.0, "raining": 5.0, "vehicle": "Car", "package_type": "food"}, {"distance_km": 1.0, "vehicle": "car"}]
    found = _report(spark, [{"split": "train"} | r for r in history] + [{"split": "test"} | r for r in holdout])
    # The functions differ by one half from 0 to 1 and from 2 to 3; the deviation is 1.
    assert tuple(found["distance_km"])[1:] == ("numeric", 50.0, 0.0, None, 1.0, True)
    # History has one value only, so no deviation.
    assert tuple(found["raining"])[1:] == ("numeric", 25.0, 50.0, None, None, False)
    # Shares: car 1/2 and 1/2, van 1/2 and 0, Car 0 and 1/2.
    assert math.isclose(found["vehicle"].distance, math.sqrt(math.log(2) / 2)) and found["vehicle"].new_value_pct == 50.0
    assert tuple(found["package_type"])[1:] == ("categorical", 50.0, 50.0, 0.0, 0.0, False)
    assert tuple(found["home_zone"])[1:] == ("categorical", 75.0, 100.0, None, None, False)


def test_no_rows(spark):
    assert all(tuple(r)[2:] == (None, None, None, None, False) for r in _report(spark, []).values())
