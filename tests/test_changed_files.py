"""Raw files that change within a session are loaded again."""

import os
import shutil

from wayledger.plans import booking_load


def test_loaded_tables_follow_the_raw_files(spark, data_root, tmp_path):
    folder = str(tmp_path / "raw")
    os.makedirs(folder)
    for name in os.listdir(os.path.join(data_root, "odd")):
        # The copy leaves out the modes of the files, which may be read-only.
        shutil.copyfile(os.path.join(data_root, "odd", name), os.path.join(folder, name))
    before = booking_load.loaded(spark, folder)
    count = before.bookings.count()
    assert booking_load.loaded(spark, folder) is before
    shutil.copyfile(os.path.join(data_root, "sf0.001", "bookings.parquet"), os.path.join(folder, "bookings.parquet"))
    assert booking_load.loaded(spark, folder).bookings.count() != count
