"""Prediction of returning customers, on customers and bookings made up for the test."""

import datetime as dt
import random

from pyspark.ml import PipelineModel

from wayledger.plans.customer_return import customer_return_from

CUTOFF = dt.date(2025, 10, 1)
CUSTOMERS = "customer_id string, signed_up_on date, segment string, loyalty_tier string, preferred_channel string"
BOOKINGS = "customer_id string, booked_ts timestamp_ntz, status string"


def _tables(spark):
    """Every other customer books about once a month, the rest once in their first year."""
    rng, customers, bookings = random.Random(5), [], []
    for i in range(120):
        customers.append((f"C{i}", dt.date(2023, 6, 1), "ab"[i % 2 if i % 5 else 0], None, "app"))
        days = range(rng.randrange(30), 900, 30) if i % 2 else [rng.randrange(300)]
        bookings += [(f"C{i}", dt.datetime(2023, 7, 1) + dt.timedelta(days=d), " confirmed") for d in days]
    customers += [("late", CUTOFF, "a", None, None), ("undated", None, "a", None, None), ("quiet", dt.date(2025, 9, 30), None, None, None)]
    return spark.createDataFrame(customers, CUSTOMERS), bookings


def test_regular_customers_return_and_later_bookings_stay_unseen(spark, tmp_path):
    customers, rows = _tables(spark)
    edges = [
        ("C0", dt.datetime(2025, 12, 31, 23, 59), "CONFIRMED "), ("C2", dt.datetime(2026, 1, 1), "Confirmed"),
        ("C4", dt.datetime(2025, 10, 1), "Confirmed"), ("C6", dt.datetime(2025, 11, 1), "Cancelled"), ("C8", None, "Confirmed"),
    ]
    out = str(tmp_path / "all")
    found = {r.customer_id: r for r in customer_return_from(customers, spark.createDataFrame(rows + edges, BOOKINGS), out, CUTOFF).collect()}
    assert sorted(found) == sorted([f"C{i}" for i in range(120)] + ["quiet"])
    assert [found[f"C{i}"].returned for i in (0, 2, 4, 6, 8)] == [True, False, True, False, False]
    regular, others = ([found[f"C{i}"].return_probability for i in range(start, 120, 2)] for start in (1, 0))
    assert min(regular) > max(others) and 0 <= min(others) and max(regular) <= 1

    fit = spark.read.parquet(f"{out}/fits").first()
    assert (fit.first_cutoff, fit.last_cutoff, fit.n_rows) == (dt.date(2024, 7, 1), dt.date(2025, 7, 1), 600)
    assert fit.metrics["auc_last_cutoff"] > 0.9 and fit.params["regParam"] == "0.01" and PipelineModel.load(fit.model_path).stages

    before = spark.createDataFrame([r for r in rows if r[1].date() < CUTOFF], BOOKINGS)
    again = customer_return_from(customers, before, str(tmp_path / "before"), CUTOFF).collect()
    assert all(abs(r.return_probability - found[r.customer_id].return_probability) < 1e-9 and not r.returned for r in again)


def test_nobody_to_learn_from(spark, tmp_path):
    customers, none = spark.createDataFrame([("new", dt.date(2025, 9, 1), None, None, None)], CUSTOMERS), spark.createDataFrame([], BOOKINGS)
    assert [tuple(r) for r in customer_return_from(customers, none, str(tmp_path / "a"), CUTOFF).collect()] == [("new", 0.5, False)]
    assert customer_return_from(customers.limit(0), none, str(tmp_path / "b"), CUTOFF).collect() == []
