"""Load semantics on small hand-built raw files (including odd rows)."""

import datetime as dt
from decimal import Decimal

import pytest

from wayledger.plans.booking_load import (
    constraint_report_from,
    load_bookings_from,
    load_customers_from,
    load_routes_from,
    quarantine_bookings_from,
)
from wayledger.sources.tables import RAW_SCHEMAS


@pytest.fixture(scope="module")
def raw(spark):
    routes = spark.createDataFrame(
        [
            ("R00001", "Alpha Express", "Aville", "Bville", 100, "5,000", "coach", 4, 1),
            ("R00001", "Alpha Express", "Aville", "Bville", 100, "9,999", "coach", 4, 2),  # later copy: ignored
            ("R00002", None, "Aville", "Cville", 50, "100", "coach", 1, 3),  # null agency
            ("R00002", "Beta", "Aville", "Cville", 50, "100", "coach", 1, 4),  # first valid R00002
            ("R00003", "Gamma", "Same", "Same", 10, "100", "bus", 1, 5),  # equal cities
            ("R00004", "Delta", "Aville", None, -5, "1-2", "bus", -1, 6),  # several failures
        ],
        RAW_SCHEMAS["routes"],
    )
    customers = spark.createDataFrame(
        [
            ("C0000001", "Aville", "2024-01-15", "family", "gold", "web", 1, 1),
            ("C0000001", "Bville", "2024-02-15", "family", "gold", "web", 2, 7),  # later batch: ignored
            ("C0000002", "Aville", "N/A", "family", "gold", "web", 1, 2),  # bad date: quarantined
            ("C0000002", "Cville", "03/01/2024", "family", "gold", "web", 3, 8),  # after placeholder: ignored
            ("C0000003", "Averyverylongcity", "2024-01-01", None, None, None, 1, 3),  # too long
        ],
        RAW_SCHEMAS["customers"],
    )
    bookings = spark.createDataFrame(
        [
            ("B00000001", "C0000001", "R00001", "2024-03-01 10:00:00", None, 2, "XAF 1,500", "web", "Confirmed", 1, 1),
            ("B00000001", "C0000001", "R00001", "2024-03-01 10:00:00", None, 2, "9,000", "web", "Cancelled", 2, 9),
            ("B00000002", "C0000002", "R00002", "03/05/2024 09:30", "", 1, None, "web", "confirmed ", 2, 10),
            ("B00000003", "C0000009", "R00003", "2024-03-01", None, 1, "100", "web", "Pending", 2, 11),  # route quarantined
            ("B00000004", None, "R00001", "junk", None, 0, "-5", "a-very-long-channel", "Confirmed", 2, 12),
            ("B00000005", "C0000002", "R00001", None, None, None, "", None, None, 3, 13),
        ],
        RAW_SCHEMAS["bookings"],
    )
    return routes, customers, bookings


def test_routes_first_valid_row_wins(raw):
    routes, _, _ = raw
    got = {r.route_id: r for r in load_routes_from(routes).collect()}
    assert set(got) == {"R00001", "R00002"}
    assert got["R00001"].base_fare_xaf == Decimal("5000.00")
    assert got["R00002"].agency == "Beta"


def test_bookings_insert_if_absent_and_quarantine(raw):
    routes, _, bookings = raw
    loaded_routes = load_routes_from(routes)
    got = {r.booking_id: r for r in load_bookings_from(bookings, loaded_routes).collect()}
    assert set(got) == {"B00000001", "B00000002", "B00000005"}
    # the first load wins; the later resend never updates it
    assert got["B00000001"].status == "Confirmed" and got["B00000001"].load_batch == 1
    assert got["B00000002"].booked_ts == dt.datetime(2024, 3, 5, 9, 30)
    assert got["B00000002"].amount_xaf == Decimal("0.00")
    assert got["B00000005"].amount_xaf == Decimal("0.00") and got["B00000005"].seats is None
    q = {r.line_no: r.reasons for r in quarantine_bookings_from(bookings, loaded_routes).collect()}
    assert q[11] == ["fk_route_id"]
    assert q[12] == sorted(
        ["not_null_customer_id", "bad_booked_ts", "check_amount_xaf", "check_seats", "length_channel"]
    )
    assert 9 not in q  # ignored as already loaded, not quarantined


def test_customers_with_placeholders(raw):
    routes, customers, bookings = raw
    got = {r.customer_id: r for r in load_customers_from(customers, bookings, load_routes_from(routes)).collect()}
    assert set(got) == {"C0000001", "C0000002"}
    assert got["C0000001"].home_city == "Aville" and got["C0000001"].load_batch == 1
    assert got["C0000001"].is_placeholder is False
    assert got["C0000001"].signed_up_on == dt.date(2024, 1, 15)
    # booking of batch 2 arrives before the real row of batch 3: placeholder wins
    ph = got["C0000002"]
    assert ph.is_placeholder is True and ph.load_batch == 2
    assert ph.home_city == ph.segment == ph.loyalty_tier == ph.preferred_channel == "UNKNOWN"
    assert ph.signed_up_on is None


def test_constraint_report_counts(raw):
    routes, customers, bookings = raw
    rep = {(r.table_name, r.rule): r.violations for r in constraint_report_from(customers, routes, bookings).collect()}
    assert rep[("customers", "duplicate_key")] == 2
    assert rep[("customers", "bad_signed_up_on")] == 1
    assert rep[("customers", "length_home_city")] == 1
    assert rep[("routes", "duplicate_key")] == 2
    assert rep[("routes", "not_null_agency")] == 1
    assert rep[("routes", "check_different_cities")] == 1
    assert rep[("routes", "bad_base_fare_xaf")] == 1
    assert rep[("routes", "check_distance_km")] == 1
    assert rep[("bookings", "duplicate_key")] == 1
    assert rep[("bookings", "fk_customer_id")] == 1  # C0000009; null customer violates nothing here
    assert rep[("bookings", "fk_route_id")] == 0  # R00003 exists in the raw route file
    assert rep[("bookings", "length_channel")] == 1
    assert rep[("bookings", "check_seats")] == 1
    assert len(rep) == 7 + 12 + 13


def test_constraint_report_query_equals_raw_computation(spark, data_root):
    import os

    from wayledger.plans.booking_load import constraint_report
    from wayledger.sources.tables import RawTables

    data_dir = os.path.join(data_root, "odd")
    raw = RawTables(spark, data_dir)
    got = {(r.table_name, r.rule): r.violations for r in constraint_report(spark, data_dir).collect()}
    want = {(r.table_name, r.rule): r.violations for r in constraint_report_from(raw.customers, raw.routes, raw.bookings).collect()}
    assert got == want and len(got) == 32
