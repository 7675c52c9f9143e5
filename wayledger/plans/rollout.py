"""Judges the challenger's rollout from the service log: phases, success criteria, drift episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayledger.operators.ordering import rolling_over_last, with_global_position
from wayledger.operators.percentiles import rank_index_stats
from wayledger.plans.routing import FALLBACK_VERSION, canary_rule
from wayledger.plans.service_log import (
    ROLLBACK_MAE,
    drifted_decisions,
    outcome_records_of,
    parsed_log,
    placed_challenger_outcomes,
    rolled_errors,
    routing_records,
)

#: Planned phases: number, first and last day of the rollout, percent of the eligible traffic.
PHASES = [(1, 1, 3, 10), (2, 4, 7, 25), (3, 8, 14, 50), (4, 15, None, 100)]
#: Largest mean error, in minutes, with which a phase may be left and the rollout counts as a success.
TARGET_MAE = 8.5
#: Success criteria: name, threshold, and whether the observed value must reach it or stay below.
CRITERIA = [
    ("days_without_rollback", 7.0, "at_least"),
    ("challenger_mae", TARGET_MAE, "at_most"),
    ("latency_p95_ms", 500.0, "below"),
    ("failure_pct", 0.1, "below"),
]
#: Lines of the log whose drift episodes and outcomes meet in one group.
_STRETCH = 1_024


def _day() -> Column:
    return F.floor(F.col("event_ts") / 86400)


def canary_phase_gates_from(log: DataFrame) -> DataFrame:
    """One row for each planned phase: eligible traffic, share served, errors, rollbacks and the verdict.

    The rollout starts on the first day with a request served by the challenger. Phases
    without records, also all of them when the challenger served nothing, have zero counts.
    """
    phases = log.sparkSession.createDataFrame(PHASES, "phase int, first int, last int, planned_pct int")
    routing = routing_records(log)
    start = routing.where("routed_to_challenger").agg(F.min(_day()).alias("start"))
    day = _day() - F.col("start") + 1
    in_phase = (F.col("day") >= F.col("first")) & (F.col("day") <= F.coalesce("last", F.col("day")))

    def by_phase(records: DataFrame, *measures: Column) -> DataFrame:
        # The start is one row and the phases are four.
        dated = records.crossJoin(F.broadcast(start)).withColumn("day", day)
        return dated.join(F.broadcast(phases), in_phase).groupBy("phase").agg(*measures)

    eligible = routing.where(canary_rule(F.col("distance_km"), F.col("hour_of_day"), F.col("raining")))
    served = F.count_if("routed_to_challenger")
    traffic = by_phase(eligible, F.count("*").alias("eligible_requests"), (100.0 * served / F.count("*")).alias("challenger_pct"))
    errors = by_phase(
        rolled_errors(placed_challenger_outcomes(log)),
        F.count("*").alias("outcomes"),
        F.avg("absolute_error").alias("mae"),
        F.count_if("rollback_triggered").alias("rollbacks"),
    )
    gates = phases.join(traffic, "phase", "left").join(errors, "phase", "left").fillna(0, ["eligible_requests", "outcomes", "rollbacks"])
    exit_met = (F.col("outcomes") > 0) & (F.col("mae") <= TARGET_MAE) & (F.col("rollbacks") == 0)
    return gates.select(
        "phase", "planned_pct", "eligible_requests", "challenger_pct", "outcomes", "mae", "rollbacks",
        F.coalesce(exit_met, F.lit(False)).alias("exit_met"),
    )


def rollout_success_report_from(log: DataFrame) -> DataFrame:
    """One row for each success criterion: what was observed, the threshold, and whether it is met.

    A criterion without records to judge has a null observation and is not met.
    """
    errors = rolled_errors(placed_challenger_outcomes(log)).agg(
        F.max(F.when(F.col("rollback_triggered"), _day())).alias("rollback"), F.avg("absolute_error").alias("challenger_mae")
    )
    days = log.agg(F.min(_day()).alias("first"), F.max(_day()).alias("last"))
    routing = routing_records(log)
    latency = rank_index_stats(
        routing.select(F.lit("all").alias("models"), F.coalesce("latency_ms", F.lit(0.0)).alias("v")), "models", "v", [("p95", 0.95)]
    ).agg(F.max("p95").alias("latency_p95_ms"))
    failed = F.count_if(F.col("model_version") == FALLBACK_VERSION)
    failures = routing.agg(F.try_divide(100.0 * failed, F.count("*")).alias("failure_pct"))
    # Four tables of one row each.
    facts = days.crossJoin(errors).crossJoin(latency).crossJoin(failures).withColumn(
        "days_without_rollback", F.coalesce(F.col("last") - F.col("rollback"), F.col("last") - F.col("first") + 1)
    )

    def judged(name: str, threshold: float, rule: str) -> Column:
        observed = F.col(name).cast("double")
        met = {"at_least": observed >= threshold, "at_most": observed <= threshold, "below": observed < threshold}[rule]
        return F.struct(
            F.lit(name).alias("criterion"), observed.alias("observed"), F.lit(threshold).alias("threshold"),
            F.coalesce(met, F.lit(False)).alias("met"),
        )

    return facts.select(F.explode(F.array(*[judged(*c) for c in CRITERIA])).alias("c")).select("c.*")


def drift_episodes(log: DataFrame) -> DataFrame:
    """Longest runs of consecutive routing decisions that drift in the same way.

    Each decision is compared with the one before it, in blocks of the log; only the first of
    each run is then put in order, and the next run's tells where it ends.
    """
    decisions = drifted_decisions(log).select("_pos", "line_no", "drift")
    pair = rolling_over_last(decisions, "_pos", 2, {"before": F.first(F.struct("line_no", "drift"))})
    changes = pair.where((F.col("_pos") == 0) | ~F.col("drift").eqNullSafe(F.col("before.drift")))
    runs = with_global_position(changes, [F.col("_pos")], "run").select("run", "_pos", "line_no", "drift", "before")
    following = runs.select((F.col("run") - 1).alias("run"), F.col("_pos").alias("next_pos"), F.col("before.line_no").alias("last"))
    end = decisions.agg((F.max("_pos") + 1).alias("end_pos"), F.max("line_no").alias("end_line"))
    return runs.join(following, "run", "left").crossJoin(F.broadcast(end)).where("drift is not null").select(
        F.col("line_no").alias("first_line_no"),
        F.coalesce("last", "end_line").alias("last_line_no"),
        F.col("drift").alias("kind"),
        (F.coalesce("next_pos", "end_pos") - F.col("_pos")).alias("requests"),
    )


def drift_response_from(log: DataFrame) -> DataFrame:
    """Each drift episode with the errors logged meanwhile and the response that they call for."""
    episodes = drift_episodes(log)
    # Episodes and outcomes meet in short stretches of the log, so a long episode is spread too.
    stretches = F.sequence(F.floor(F.col("first_line_no") / _STRETCH), F.floor(F.col("last_line_no") / _STRETCH))
    spread = episodes.select("first_line_no", "last_line_no", F.explode(stretches).alias("stretch"))
    outcomes = outcome_records_of(log).where("absolute_error is not null").select(
        "line_no", "absolute_error", F.floor(F.col("line_no") / _STRETCH).alias("stretch")
    )
    met = spread.join(outcomes, "stretch").where(F.col("line_no").between(F.col("first_line_no"), F.col("last_line_no")))
    errors = met.groupBy("first_line_no").agg(F.count("*").alias("outcomes"), F.avg("absolute_error").alias("mae"))
    response = F.when(F.col("mae") >= ROLLBACK_MAE, "escalate to data team").when(
        F.col("mae").isNotNull(), "investigate feature importance shift"
    )
    return episodes.join(errors, "first_line_no", "left").fillna(0, ["outcomes"]).withColumn("response", response)


def canary_phase_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each phase of the planned rollout met its exit criteria."""
    return canary_phase_gates_from(parsed_log(spark, data_dir))


def rollout_success_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rollout judged against its success criteria."""
    return rollout_success_report_from(parsed_log(spark, data_dir))


def drift_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift episodes of the service log and what to do about each."""
    return drift_response_from(parsed_log(spark, data_dir))
