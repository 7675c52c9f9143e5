"""Changes of bookings that the insert-only load ignored, on rows made up for the test."""

from wayledger.plans.booking_changes import missed_changes_from
from wayledger.plans.booking_load import bookings_checked
from wayledger.sources.tables import RAW_SCHEMAS


def _row(booking, batch, line, status="Confirmed", amount="100", seats=1, customer="C0000001", booked="2024-05-01 10:00:00"):
    return (booking, customer, "R00001", booked, None, seats, amount, "app", status, batch, line)


def test_first_and_latest_valid_rows_are_compared(spark):
    rows = [
        _row("cancelled", 1, 1), _row("cancelled", 2, 2, "Cancelled", "XAF 250"),
        _row("reversed", 1, 1), _row("reversed", 2, 2, "Cancelled"), _row("reversed", 3, 3),
        _row("spelling", 1, 1), _row("spelling", 2, 2, amount="XAF 100", booked="2024-05-01T10:00:00"),
        _row("nulls", 1, 1, None, None), _row("nulls", 2, 2, None, None, None),
        # The last row is not valid and does not count; within a batch the later line does.
        _row("invalid", 4, 9, " confirmed"), _row("invalid", 4, 10), _row("invalid", 5, 1, "Cancelled", "-5"),
        _row("invalid", 1, 5, "Cancelled", "-5"), _row("once", 1, 1), _row("both", 1, 1), _row("both", 1, 1),
    ]
    rows = [(r[0][:9], *r[1:]) for r in rows]
    routes = spark.createDataFrame([("R00001",)], "route_id string")
    checked = bookings_checked(spark.createDataFrame(rows, RAW_SCHEMAS["bookings"]), routes)
    found = {r.booking_id: tuple(r)[1:] for r in missed_changes_from(checked).collect()}
    assert found == {
        "cancelled": (1, 2, ["amount_xaf", "status"], "Confirmed", "Cancelled", 100, 250),
        "nulls": (1, 2, ["seats"], None, None, 0, 0),
        "invalid": (4, 4, ["status"], " confirmed", "Confirmed", 100, 100),
    }
