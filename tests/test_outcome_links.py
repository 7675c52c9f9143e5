"""Requests found behind outcomes, on records made up for the test."""

import random

from wayledger.plans.outcome_links import linked_outcomes

LOG = (
    "line_no long, kind string, event_ts double, model_version string, distance_km double, hour_of_day int, raining int, "
    "prediction_minutes double, predicted_minutes double, absolute_error double"
)


def _shared(values):
    return values[0] if values and None not in values and len(set(values)) == 1 else None


def test_candidates_equal_brute_force(spark):
    rng = random.Random(3)
    requests, outcomes = [], []
    for line in range(900):
        at = rng.choice([None, *[float(t) for t in range(0, 400, 10)] * 3])
        model, prediction = rng.choice(["a", "a", "a", "b", None]), rng.choice([None, 5.0, 5.0, 6.0, 7.5])
        if line % 3:
            requests.append((line, "routing", at, model, rng.choice([2.0, 2.0, 3.0, None]), rng.choice([9, 9, 9, 10]), rng.choice([0, 0, 0, None]), prediction, None, None))
        else:
            outcomes.append((line, "ground_truth", at, model, None, None, None, None, prediction, float(line)))
    found = linked_outcomes(spark.createDataFrame(requests + outcomes, LOG), longest_wait=20).collect()
    wanted = {}
    for line, _, at, model, *_, prediction, error in outcomes:
        own = [] if None in (at, model, prediction) else [
            r for r in requests if r[3] == model and r[7] == prediction and r[2] is not None and at - 20 <= r[2] <= at
        ]
        wanted[line] = (line, model, error, len(own), *[_shared([r[i] for r in own]) for i in (4, 5, 6)])
    assert len(found) == len(wanted) and {r.line_no: tuple(r) for r in found} == wanted
    assert sum(r.distance_km is not None for r in found) > 10 and any(r.candidates > 1 for r in found)
