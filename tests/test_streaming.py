"""Streaming jobs over several micro-batches equal their batch counterparts."""

import os

import pyarrow.parquet as pq
import pytest

from wayledger.plans import service_log
from wayledger.plans.deliveries import delivery_tables
from wayledger.streaming import log_monitor, rollback_monitor
from wayledger.streaming.seen_ids import SeenIds


def _deliver_in_parts(src_dir, name, landing, parts):
    """Write table ``name`` into ``landing`` as ``parts`` files in line order."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet")).sort_by("line_no")
    size = -(-table.num_rows // parts)
    os.makedirs(landing, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _rows(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: r[key])


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_stream_rollback_equals_batch(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    files = _deliver_in_parts(odd, "service_log", str(tmp_path / "all"), 5)
    os.makedirs(landing)
    for part in (files[:2], files[2:3], files[3:]):  # the job stops and restarts between deliveries
        for f in part:
            os.link(f, os.path.join(landing, os.path.basename(f)))
        streamed = rollback_monitor.stream_rollback_monitor(spark, odd, out_dir=str(tmp_path / "out"), source=landing)
    batch = service_log.rollback_alerts(spark, odd)
    got, want = _rows(streamed, 0), _rows(batch.select(*streamed.columns), 0)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[:2] == w[:2] and g[3:] == w[3:]
        assert (g[2] is None and w[2] is None) or g[2] == pytest.approx(w[2])


@pytest.mark.parametrize("batches", [1, 2, 7, 16, 100, 273])
def test_segments_cover_each_micro_batch_once(batches):
    covered = []
    for name in SeenIds(None, "", fan_in=4).segments(batches):
        level, start = map(int, name.split("-"))
        covered += range(start, start + 4**level)
    assert covered == list(range(batches))


def test_seen_ids_survive_merges_and_replays(spark, tmp_path):
    """Made-up ids, a missing one included, over five micro-batches, two of which run twice."""
    seen = SeenIds(spark, str(tmp_path / "seen"), fan_in=2)
    batches = [["a", "b"], ["b", None], [], [None, "c", "a"], ["d", "c", "e"]]
    new = []
    for number in (0, 1, 1, 2, 3, 3, 4):
        rows = spark.createDataFrame([(i,) for i in batches[number]], "delivery_id string")
        fresh = seen.unseen(rows, "delivery_id", number)
        new.append({r.delivery_id for r in fresh.collect()})
        seen.add(fresh, "delivery_id", number)
    assert new == [{"a", "b"}, {None}, {None}, set(), {"c"}, {"c"}, {"d", "e"}]
    assert os.path.isdir(tmp_path / "seen" / "segment=2-0")


def test_rollback_watch_keeps_no_outcomes_in_one_task(spark, odd, tmp_path):
    """What a micro-batch hands on is the last 100 outcomes, not all of them."""
    out = tmp_path / "out"
    alerts = rollback_monitor.stream_rollback_monitor(spark, odd, out_dir=str(out))
    carried = spark.read.parquet(str(out / "carried"))
    assert carried.groupBy("batch_id").count().where(f"count > {service_log.ROLLBACK_WINDOW}").isEmpty()
    assert carried.agg({"_pos": "max"}).first()[0] + 1 == alerts.count()


def test_stream_dashboard_counts_equal_batch(spark, odd, tmp_path):
    landing = str(tmp_path / "landing")
    _deliver_in_parts(odd, "service_log", landing, 3)
    board = log_monitor.stream_log_monitor(spark, odd, out_dir=str(tmp_path / "out"), source=landing)
    split = {r.model_version: (r.predictions, r.share_pct) for r in service_log.traffic_split(spark, odd).collect()}
    latency = service_log.routing_records(service_log.parsed_log(spark, odd))
    values = {}
    for r in latency.collect():
        values.setdefault(r.model_version or "unknown", []).append(r.latency_ms or 0.0)
    rows = board.collect()
    assert {r.model_version for r in rows} == set(split)
    for r in rows:
        assert (r.predictions, pytest.approx(r.share_pct)) == (split[r.model_version][0], split[r.model_version][1])
        vals = sorted(values[r.model_version])
        n = len(vals)
        for p, got in ((0.5, r.latency_p50), (0.95, r.latency_p95), (0.99, r.latency_p99)):
            ranks = [i for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(i - int(n * p)) for i in ranks) <= 0.01 * n + 1e-9
