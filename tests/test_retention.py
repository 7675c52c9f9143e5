import os

import pytest

from wayledger.plans import retention
from wayledger.plans.booking_load import loaded


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_second_route_agrees_and_writes_one_csv(spark, data_root, tmp_path, folder):
    data_dir = os.path.join(data_root, folder)
    out = str(tmp_path / "matrix")
    written = retention.validate_retention(spark, data_dir, out_dir=out)
    primary = retention.cohort_retention(spark, data_dir)
    assert written.count() == primary.count()
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    with open(next(os.path.join(out, f) for f in os.listdir(out) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip().startswith("signup_month,cohort_size,month_1")


def test_mismatch_fails(spark, data_root, monkeypatch):
    tables = loaded(spark, os.path.join(data_root, "sf0.001"))
    original = retention.retention_by_bitmask
    monkeypatch.setattr(retention, "retention_by_bitmask", lambda t: original(t).limit(1))
    with pytest.raises(retention.RetentionMismatchError):
        retention.validate_retention_from(tables)
