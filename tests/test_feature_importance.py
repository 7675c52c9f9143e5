"""Importance of model inputs in two periods, on deliveries made up for the test."""

import datetime as dt
import random

from wayledger.plans.deliveries import PREPARED_COLUMNS, delivery_tables
from wayledger.plans.feature_importance import FEATURES, feature_importance_shift_from, with_exchanged_features
from wayledger.plans.training import CATEGORICAL_FEATURES, feature_frame


def _prepared(spark, data_dir):
    """Times follow the distance at first, and the rain later."""
    schema = delivery_tables(spark, data_dir).enriched.select(*PREPARED_COLUMNS).schema
    rng, rows = random.Random(3), []
    for i in range(400):
        km, rain, late = rng.uniform(1, 20), rng.randrange(2), i >= 200
        values = {c: rng.choice("xyz") for c in CATEGORICAL_FEATURES if not c.startswith("market")}
        values |= {c: rng.uniform(0, 1) for c in schema.names if c.startswith(("congestion", "tarred"))}
        values |= {
            "delivery_id": f"D{i}", "requested_at": dt.datetime(2025, 1, 1) + dt.timedelta(hours=7 * i), "distance_km": km, "raining": rain,
            "experience_months": rng.randrange(60), "market_zone": rng.randrange(2), "market_zone_dropoff": rng.randrange(2),
            "actual_minutes": (30.0 + 40 * rain if late else 30.0 + 3 * km) if i % 10 else None,
        }
        rows.append(tuple(values.get(c) for c in schema.names))
    return spark.createDataFrame(rows[:200], schema), spark.createDataFrame(rows[200:], schema)


def test_importance_follows_what_decides_the_time(spark, sf_small, tmp_path):
    history, holdout = _prepared(spark, sf_small)
    found = {r.feature: r for r in feature_importance_shift_from(history, holdout, str(tmp_path), model="linear").collect()}
    assert sorted(found) == sorted(FEATURES)
    assert found["distance_km"].rank_before == found["raining"].rank_after == 1
    assert found["distance_km"].importance_before > 5 > abs(found["distance_km"].importance_after)
    for side in ("before", "after"):
        ordered = sorted(found.values(), key=lambda r: (-r[f"importance_{side}"], r.feature))
        assert [r[f"rank_{side}"] for r in ordered] == list(range(1, 16))
    fits = {f.part: f for f in spark.read.parquet(f"{tmp_path}/fits").collect()}
    assert sorted(fits) == ["history", "holdout"]
    # Of the earlier 140 and the later 60 rows, every tenth has no time.
    assert all((f.n_rows, f.n_judged) == (126, 54) and f.mae >= 0 and f.first_request < f.last_request for f in fits.values())


def test_each_value_is_used_once(spark, sf_small):
    rows = feature_frame(_prepared(spark, sf_small)[0])
    copies = with_exchanged_features(rows).select("exchanged", "delivery_id", "distance_km", "experience_months").collect()
    own = {r.delivery_id: r for r in copies if r.exchanged is None}
    moved = {r.delivery_id: r for r in copies if r.exchanged == "distance_km"}
    assert len(copies) == 200 * 16 and sorted(own) == sorted(moved)
    assert sorted(r.distance_km for r in own.values()) == sorted(r.distance_km for r in moved.values())
    assert all(own[d].distance_km != moved[d].distance_km and own[d].experience_months == moved[d].experience_months for d in own)


def test_no_rows(spark, sf_small, tmp_path):
    none = _prepared(spark, sf_small)[0].limit(0)
    found = feature_importance_shift_from(none, none, str(tmp_path)).collect()
    assert all(r.importance_before is None and r.rank_before == r.rank_after for r in found)
    assert [r.feature for r in sorted(found, key=lambda r: r.rank_before)] == sorted(FEATURES)
