import datetime as dt
import math
import os
import statistics

import pytest
from pyspark.sql import functions as F
from wayledger.plans import accuracy, deliveries
from wayledger.sources.tables import RAW_SCHEMAS

T = dt.datetime


@pytest.fixture(scope="module")
def metric_frame(spark):
    rows = [
        (20.0, 20.0, 2.5, T(2026, 9, 1, 8, 15), "groceries", 0, "Akwa"),
        (30.0, 42.0, 7.1, T(2026, 9, 1, 14, 30), "pharmacy", 1, "Deido"),
        (45.0, 40.0, 12.0, T(2026, 9, 2, 23, 59), "groceries", 0, "Bonanjo"),
        (15.0, 10.0, 4.9, T(2026, 9, 3, 0, 5), "documents", 0, "Akwa"),
    ]
    return spark.createDataFrame(
        rows,
        "actual_minutes double, predicted_minutes_v1 double, distance_km double, requested_at timestamp_ntz, "
        "package_type string, raining int, pickup_zone string",
    )


def test_overall_metrics_example(metric_frame):
    r = accuracy.overall_metrics_from(metric_frame).first()
    assert r.n_rows == 4 and r.mae == 5.5 and r.rmse == pytest.approx(math.sqrt(48.5))
    assert r.median_ae == 5.0 and r.pct_over_10 == 25.0


def test_null_error_counts_in_share_denominator(spark, metric_frame):
    extra = spark.createDataFrame([(None, 10.0, 1.0, T(2026, 9, 4), "food", 0, "Akwa")], metric_frame.schema)
    r = accuracy.overall_metrics_from(metric_frame.unionByName(extra)).first()
    assert r.n_rows == 5 and r.mae == 5.5 and r.pct_over_10 == 20.0


def test_segments_values_and_text(metric_frame):
    got = {(r.dimension, r.segment_value): r for r in accuracy.segment_metrics_from(metric_frame).collect()}
    assert {k[1] for k in got if k[0] == "distance_bucket"} == {"0.0", "1.0", "2.0"}
    assert {k[1] for k in got if k[0] == "hour_of_day"} == {"8", "14", "23", "0"}
    assert got[("pickup_zone", "Akwa")].n_rows == 2 and got[("pickup_zone", "Akwa")].mae == 2.5
    assert got[("raining", "1")].mae == 12.0


def test_incumbent_rule_examples(spark):
    df = spark.createDataFrame([(5.0, 0), (18.5, 1), (None, None)], "distance_km double, raining int")
    got = [r.p for r in df.select(accuracy.incumbent_minutes(F.col("distance_km"), F.col("raining")).alias("p")).collect()]
    assert got == [27.5, 93.44, 10.0]


def _requests(spark):
    rows = [
        ("D1", T(2026, 5, 1, 11, 0), 18.5, 0),  # rule true, scored -> challenger
        ("D2", T(2026, 5, 1, 11, 0), 5.0, 0),  # too short -> incumbent 27.5
        ("D3", T(2026, 5, 1, 11, 0), 18.5, 1),  # raining -> incumbent
        ("D4", T(2026, 5, 1, 13, 0), 24.9, None),  # rule true, no score -> fallback
        ("D5", None, 20.0, 0),  # missing hour -> incumbent
    ]
    return spark.createDataFrame(rows, "delivery_id string, requested_at timestamp_ntz, distance_km double, raining int")


def test_chronological_split_ten_days(spark):
    rows = [(f"d{i}", T(2026, 9, 1) + dt.timedelta(days=i)) for i in (3, 7, 0, 9, 1, 5, 2, 8, 4, 6)]
    df = spark.createDataFrame(rows, "delivery_id string, requested_at timestamp_ntz")
    out = deliveries.chronological_split_from(df, 0.2).collect()
    train = [r.requested_at for r in out if r.split == "train"]
    test = [r.requested_at for r in out if r.split == "test"]
    assert len(train) == 8 and len(test) == 2 and max(train) < min(test)


def test_dedupe_and_enrich_fixture(spark):
    raw = spark.createDataFrame(
        [
            ("DV-0054096", "2026-05-01 10:00:00", "RD-029", "PK14", "Deido", 3.31, "groceries", "yes", 38.5, 28.6, "v1.4.2", 1),
            ("DV-0054090", "01/05/2026 10:00", "RD-030", "Akwa", "Bepanda", 7.43, "pharmacy", "no", 43.5, 50.8, "v1.4.2", 2),
            ("Dv-0054094", "1761076800", "RD-032", "Deido", "Bonapriso", 10.83, "groceries", "False", 44.6, 62.9, "v1.4.2", 3),
            ("DV-0054096", "2026-05-01 10:00:00", "RD-029", "PK14", "Deido", 3.31, "groceries", "yes", 99.0, 28.6, "v1.4.2", 4),
        ],
        RAW_SCHEMAS["deliveries"],
    )
    riders = spark.createDataFrame(
        [("RD-029", "2023-06-26", "tricycle", 39, "Deido", 1), ("RD-030", "2023-03-06", "motorbike", 24, "Akwa", 2),
         ("RD-032", "2023-05-16", "bicycle", 6, "PK14", 3)],
        RAW_SCHEMAS["riders"],
    )
    zones = spark.createDataFrame(
        [("Akwa", 1.6, 77, "False"), ("Deido", 1.8, 87, "yes"), ("Bepanda", 2.0, 85, "1"), ("PK14", 2.4, 68, "0"),
         ("Bonapriso", 1.3, 84, "true")],
        RAW_SCHEMAS["zones"],
    )
    clean = deliveries.clean_deliveries_from(raw)
    got = {r.delivery_id: r for r in clean.collect()}
    assert len(got) == 3 and got["DV-0054096"].actual_minutes == 38.5
    assert got["DV-0054090"].requested_at == T(2026, 1, 5, 10, 0) and got["Dv-0054094"].raining == 0
    z = {r.zone: r.market_zone for r in deliveries.clean_zones_from(zones).collect()}
    assert z == {"Akwa": 0, "Deido": 1, "Bepanda": 1, "PK14": 0, "Bonapriso": 1}
    enriched = deliveries.enrich_deliveries_from(clean, deliveries.clean_riders_from(riders), deliveries.clean_zones_from(zones))
    assert enriched.count() == 3 and "vehicle" in enriched.columns and "zone_dropoff" not in enriched.columns


def test_approx_quantiles_within_rank_tolerance(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    clean = deliveries.delivery_tables(spark, data_dir).clean
    approx = {(r.dimension, r.segment_value): r for r in accuracy.approx_segment_error_quantiles_from(clean).collect()}
    values = {}
    seg = accuracy.explode_segments(clean.withColumn("ae", F.abs(F.col("actual_minutes") - F.col("predicted_minutes_v1"))), ["ae"])
    for r in seg.where("ae IS NOT NULL").collect():
        values.setdefault((r.dimension, r.segment_value), []).append(r.ae)
    assert set(approx) == set(values)
    for key, vals in values.items():
        vals.sort()
        k = len(vals)
        assert approx[key].n_values == k
        for p, got in ((0.5, approx[key].approx_median_ae), (0.9, approx[key].approx_p90_ae)):
            target = math.floor(p * (k - 1))
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * k
