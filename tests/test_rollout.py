"""Rollout phases, success criteria, drift episodes and latency summaries on small logs made up for the test."""

import math

import pytest

from wayledger.plans import service_log
from wayledger.plans.latency_history import daily_latency, latency_over_days
from wayledger.plans.rollout import canary_phase_gates_from, drift_response_from, rollout_success_report_from

DAY = 86400.0
SCHEMA = (
    "line_no long, kind string, event_ts double, model_version string, distance_km double, hour_of_day int, raining int, "
    "routed_to_challenger boolean, latency_ms double, absolute_error double"
)
CHALLENGER = service_log.CHALLENGER_VERSION


def _log(spark, rows):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], SCHEMA).repartition(5)


def _request(day, challenger=False, km=12.0, hour=12, model="incumbent", latency=5.0):
    return ("routing", None if day is None else day * DAY + 9, model, km, hour, 0, challenger, latency, None)


def _outcome(day, error, model=CHALLENGER):
    return ("ground_truth", None if day is None else day * DAY + 9, model, None, None, None, None, None, error)


def test_phases(spark):
    rows = [_request(99, km=20.0, hour=10), _outcome(99, 50.0), _request(100, True, 20.0, 10), _request(102, False, 20.0, 10)]
    rows += [_outcome(101, 8.0), _outcome(102, 9.0), _outcome(101, 90.0, "incumbent"), _request(102, True, 2.0), _request(None, True, 20.0, 10)]
    # The hundredth outcome comes in the third phase, after many errors of the first.
    rows += [_outcome(100, 8.5)] * 96 + [_outcome(107, 200.0), _outcome(114, 1.0), _outcome(None, 1.0)]
    found = [tuple(r) for r in canary_phase_gates_from(_log(spark, rows)).orderBy("phase").collect()]
    assert found == [
        (1, 10, 2, 50.0, 98, pytest.approx(8.5), 0, True),
        (2, 25, 0, None, 0, None, 0, False),
        (3, 50, 0, None, 1, 200.0, 1, False),
        (4, 100, 0, None, 1, 1.0, 1, False),
    ]


def test_phases_without_challenger_traffic(spark):
    found = canary_phase_gates_from(_log(spark, [_request(1), _outcome(1, 3.0)])).orderBy("phase").collect()
    assert [tuple(r)[2:] for r in found] == [(0, None, 0, None, 0, False)] * 4


def test_success_criteria(spark):
    rows = [_outcome(10, 9.5)] * 100 + [_request(12, latency=float(i)) for i in range(20)]
    rows += [_request(17, model="incumbent_v1.4.2_fallback", latency=None), _outcome(None, 9.5)]
    found = {r.criterion: tuple(r)[1:] for r in rollout_success_report_from(_log(spark, rows)).collect()}
    assert found == {
        "days_without_rollback": (7.0, 7.0, True),
        "challenger_mae": (pytest.approx(9.5), 8.5, False),
        "latency_p95_ms": (18.0, 500.0, True),
        "failure_pct": (pytest.approx(100 / 21), 0.1, False),
    }
    calm = {r.criterion: tuple(r)[1:] for r in rollout_success_report_from(_log(spark, [_outcome(3, 1.0), _outcome(4, 1.0)])).collect()}
    assert calm["days_without_rollback"] == (2.0, 7.0, False) and calm["challenger_mae"] == (1.0, 8.5, True)
    assert calm["latency_p95_ms"] == (None, 500.0, False) and calm["failure_pct"] == (None, 0.1, False)
    empty = rollout_success_report_from(_log(spark, [_request(1)]).limit(0)).collect()
    assert [(r.observed, r.met) for r in empty] == [(None, False)] * 4


def test_drift_episodes(spark):
    """Runs that cross partitions stay whole; other lines don't end them, another kind of drift does."""
    rows = []
    for i in range(1500):
        far, late = i < 700 or 1100 <= i, 600 <= i < 900
        rows.append(_request(1, km=30.0 if far else 12.0, hour=20 if late else 12))
        if i % 3 == 0:
            rows.append(_outcome(1, 12.0 if i > 1000 else 3.0, "any"))
    log = _log(spark, rows)
    kinds, errors = [], [(n, r[8]) for n, r in enumerate(rows) if r[0] == "ground_truth"]
    requests = [(n, r) for n, r in enumerate(rows) if r[0] == "routing"]
    for i, (n, _) in enumerate(requests):
        last = [r for _, r in requests[max(0, i - 99) : i + 1]]
        km, hour = sum(r[3] for r in last) / len(last), sum(r[4] for r in last) / len(last)
        kinds.append((n, None if i < 99 else "distance" if abs(km - 12.5) > 5 else "hour" if abs(hour - 12) > 2 else None))
    wanted, before = [], None
    for n, kind in kinds:
        if kind and kind == before:
            wanted[-1][1], wanted[-1][3] = n, wanted[-1][3] + 1
        elif kind:
            wanted.append([n, n, kind, 1])
        before = kind
    assert [w[2] for w in wanted] == ["distance", "hour", "distance"]
    for w in wanted:
        own = [e for n, e in errors if w[0] <= n <= w[1]]
        mae = sum(own) / len(own)
        w += [len(own), pytest.approx(mae), "escalate to data team" if mae >= 9.5 else "investigate feature importance shift"]
    found = drift_response_from(log).orderBy("first_line_no").collect()
    assert [list(r) for r in found] == wanted
    assert drift_response_from(log.limit(0)).count() == 0


def test_latency_over_days(spark, sf_mid):
    log = service_log.parsed_log(spark, sf_mid)
    values = {}
    for r in service_log.routing_records(log).where("event_ts is not null").collect():
        values.setdefault((r.model_version or "unknown", math.floor(r.event_ts / DAY)), []).append(r.latency_ms or 0.0)
    found = latency_over_days(daily_latency(log), 7).collect()
    assert {(r.model_version, r.day) for r in found} == set(values) and len(found) == len(values)
    for r in found:
        own = sorted(v for d in range(r.day - 6, r.day + 1) for v in values.get((r.model_version, d), []))
        assert r.n == len(own)
        for p, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert min(abs(i - math.floor(r.n * p)) for i, v in enumerate(own) if v == value) <= 0.01 * r.n
