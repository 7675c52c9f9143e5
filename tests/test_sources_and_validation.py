import os

import pyarrow.csv as pacsv
import pyarrow.parquet as pq
from wayledger.sources.tables import read_raw


def test_csv_and_parquet_sources_agree(spark, data_root, tmp_path):
    src = os.path.join(data_root, "sf0.001")
    pacsv.write_csv(pq.read_table(os.path.join(src, "routes.parquet")), str(tmp_path / "routes.csv"))
    from_csv = read_raw(spark, str(tmp_path), "routes", fmt="csv")
    from_parquet = read_raw(spark, src, "routes")
    assert from_csv.schema == from_parquet.schema
    # CSV has no separate empty string: every rule treats '' and null alike.
    blank_as_null = [tuple(None if v == "" else v for v in r) for r in from_parquet.collect()]
    assert sorted(map(tuple, from_csv.collect()), key=str) == sorted(blank_as_null, key=str)
