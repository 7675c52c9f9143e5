import json

import pytest

from wayledger.plans import service_log as sl


def _routing(i, km=12.0, hour=12, model="incumbent_v1.4.2", latency=10.0, prediction=30.0):
    payload = {
        "timestamp": 1780000000.0 + i, "distance_km": km, "hour_of_day": hour, "raining": 0,
        "routed_to_challenger": False, "model_version": model, "prediction_minutes": prediction,
        "routing_reason": "Did not satisfy conditional canary rules", "latency_ms": latency,
    }
    return f"2026-06-01 10:00:00,000 - INFO - ROUTING_DECISION: {json.dumps(payload)}"


def _outcome(i, error, model="challenger_lgbm_v1"):
    payload = {
        "timestamp": 1780000000.0 + i, "delivery_id": f"DV-{i}", "actual_minutes": 30.0,
        "predicted_minutes": 30.0 - error, "model_version": model, "absolute_error": error,
    }
    return f"2026-06-01 10:00:00,000 - INFO - GROUND_TRUTH: {json.dumps(payload)}"


def _log(spark, lines):
    return sl.parse_log_lines(spark.createDataFrame(list(enumerate(lines, start=1)), "line_no long, line string"))


def test_parse_skips_unreadable_lines(spark):
    # Made-up log lines for the test, including damaged ones.
    lines = [
        _routing(1),
        'INFO:     10.0.0.1:4000 - "GET /health HTTP/1.1" 200 OK',
        '2026-06-01 - INFO - ROUTING_DECISION: {"timestamp": 1.0, "distance_km": 3',
        '2026-06-01 - INFO - ROUTING_DECISION:{"timestamp": 1.0}',
        _routing(2) + " trailing words",
        '2026-06-01 - INFO - GROUND_TRUTH: {"timestamp": 2.0, "delivery_id": "DV-9", "actual_minutes": 20.0}',
        '2026-06-01 - WARNING - ALERT: latency high',
        '2026-06-01 - INFO - ROUTING_DECISION:  {"timestamp": 3.0, "latency_ms": null}  ',
    ]
    got = {r.line_no: r for r in _log(spark, lines).collect()}
    assert set(got) == {1, 6, 8}
    assert got[1].kind == "routing" and got[1].hour_of_day == 12 and got[1].delivery_id is None
    assert got[6].kind == "ground_truth" and got[6].model_version is None and got[6].absolute_error is None
    assert got[8].latency_ms is None and got[8].event_ts == 3.0


def test_dashboard_unknown_model_and_buckets(spark):
    lines = [_routing(1, model=None, prediction=27.0), _routing(2, prediction=-1.0), _routing(3, prediction=None)]
    log = _log(spark, lines)
    split = {r.model_version: r.predictions for r in sl.traffic_split_from(log).collect()}
    assert split == {"unknown": 1, "incumbent_v1.4.2": 2}
    buckets = {r.bucket: r.predictions for r in sl.prediction_distribution_from(log).collect()}
    assert buckets == {"25-30": 1, "-5-0": 1, "0-5": 1}


@pytest.mark.parametrize("error,triggered", [(9.6, True), (9.4, False), (9.5, True)])
def test_rollback_threshold(spark, error, triggered):
    lines = [_outcome(i, error) for i in range(100)] + [_outcome(200, 1.0, model="incumbent_v1.4.2")]
    out = sl.rollback_alerts_from(_log(spark, lines)).orderBy("line_no").collect()
    assert len(out) == 100
    assert out[98].message == "Insufficient challenger data: 99/100 deliveries" and out[98].mae_last_100 is None
    last = out[99]
    assert last.records_so_far == 100 and last.rollback_triggered is triggered
    assert last.mae_last_100 == pytest.approx(error)
    if triggered:
        assert last.message == f"ROLLBACK_TRIGGERED: MAE {error:.2f}min exceeds 9.5min threshold"
    else:
        assert last.message == f"MAE {error:.2f}min within acceptable range"


def test_rollback_window_slides(spark):
    lines = [_outcome(i, 20.0) for i in range(50)] + [_outcome(i, 1.0) for i in range(50, 160)]
    out = sl.rollback_alerts_from(_log(spark, lines)).orderBy("line_no").collect()
    assert out[99].rollback_triggered and not out[159].rollback_triggered
    assert out[120].mae_last_100 == pytest.approx((29 * 20.0 + 71 * 1.0) / 100)


def test_drift_distance_then_hour(spark):
    far = [_routing(i, km=20.0, hour=12) for i in range(100)]
    out = sl.drift_alerts_from(_log(spark, far)).orderBy("line_no").collect()
    assert out[98].message == "Insufficient logs for drift check"
    assert out[99].drift_detected and out[99].message == (
        "DRIFT_DETECTED (distance): mean 20.0km vs baseline 12.5km (shift: 7.5km)"
    )
    late = [_routing(i, km=12.0, hour=20) for i in range(100)]
    out = sl.drift_alerts_from(_log(spark, late)).orderBy("line_no").collect()
    assert out[99].message == "DRIFT_DETECTED (hour): mean 20.0h vs baseline 12.0h (shift: 8.0h)"
    calm = [_routing(i, km=17.5, hour=14) for i in range(100)]
    out = sl.drift_alerts_from(_log(spark, calm)).orderBy("line_no").collect()
    assert not out[99].drift_detected and out[99].message == "No significant drift detected"
