"""Backtest of quarterly refits."""

import datetime as dt
import random

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from wayledger.plans.backtest import retraining_backtest_from
from wayledger.plans.deliveries import PREPARED_COLUMNS, delivery_tables
from wayledger.plans.training import CATEGORICAL_FEATURES, feature_frame


STARTS = [dt.datetime(2025, 1, 1), dt.datetime(2025, 4, 1), dt.datetime(2025, 7, 1), None, dt.datetime(2026, 1, 1)]


def test_fits_know_earlier_quarters_only(spark, sf_small, tmp_path):
    """Made-up deliveries: the zone 'New' and longer times appear in the third quarter."""
    template = delivery_tables(spark, sf_small).enriched.select(*PREPARED_COLUMNS).schema
    rng, rows = random.Random(2), []
    for i in range(600):
        quarter, km = i % 5, rng.uniform(1, 20)
        if quarter == 3:  # a gap: quarters without rows are left out
            continue
        values = dict.fromkeys(template.names)
        values |= {
            "delivery_id": f"D{i}", "requested_at": STARTS[quarter] + dt.timedelta(days=i % 80),
            **dict.fromkeys(("tarred_share_pct", "tarred_share_pct_dropoff"), 50.0),
            **dict.fromkeys(("congestion_index", "congestion_index_dropoff"), 0.5),
            "experience_months": 5, "distance_km": km, **{c: "xyz"[i % 3] for c in CATEGORICAL_FEATURES if not c.startswith("market")},
            "market_zone": i // 2 % 2, "market_zone_dropoff": i // 4 % 2, "pickup_zone": "New" if quarter >= 2 else "Old", "raining": i % 2,
            "actual_minutes": (40.0 if quarter >= 2 else 10.0) + km, "predicted_minutes_v1": 20.0 + km if i % 7 else None,
        }
        rows.append(values)
    rows.append(dict.fromkeys(template.names) | {"delivery_id": "undated", "actual_minutes": 1e6})
    prepared = spark.createDataFrame([tuple(r[c] for c in template.names) for r in rows], template)
    out = str(tmp_path)
    found = retraining_backtest_from(prepared, out, model="linear").orderBy("quarter").collect()
    assert [r.quarter for r in found] == [dt.date(2025, 7, 1), dt.date(2026, 1, 1)]
    assert found[0].retrained_mae == found[0].frozen_mae > 20
    assert found[1].retrained_mae < found[1].frozen_mae / 2 and abs(found[1].incumbent_mae - 20) < 1e-6
    assert found[0].n_rows == sum(1 for r in rows if r["predicted_minutes_v1"] and STARTS[2] <= r["requested_at"] < STARTS[4])

    fits = spark.read.parquet(f"{out}/fits").orderBy("last_quarter").collect()
    assert len(fits) == 2 and all(f.n_rows and f.mae is not None for f in fits)
    place = CATEGORICAL_FEATURES.index("pickup_zone")
    known = [PipelineModel.load(f.model_path).stages[2].labelsArray[place] for f in fits]
    assert [set(k) for k in known] == [{"Old"}, {"Old", "New"}]

    # A zone that the fit never saw is encoded as zeros only.
    unseen = PipelineModel.load(fits[0].model_path).transform(feature_frame(prepared.where(F.col("pickup_zone") == "New"))).first()
    assert unseen.pickup_zone_vec.numNonzeros() == 0
