"""Where broker tasks lose time: how long they stay in each status, and which open ones are overdue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinirank.operators.changes import change_points
from clinirank.operators.profiling import exact_quantiles
from clinirank.plans.tasks import CLOSED, CURRENT_TASK_STATE_SQL, EVENT_COLUMNS, EVENT_ORDER, PRIORITIZE_TASKS_SQL, current_task_state, gut_priority

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR
#: Days that a task may stay open, by the lowest priority to which they apply; lower and missing priorities have the last.
AGE_LIMITS = ((64, 180), (27, 365))
AGE_LIMIT_BELOW = 730


def status_stays(events: DataFrame) -> DataFrame:
    """One row per stay of a task in a status: ``task_id``, ``status``, ``next_status`` and its length in microseconds.

    Successive events with the same status are one stay. It ends when the next begins; the last has no end.
    """
    points = change_points(events.select(*EVENT_COLUMNS).distinct(), "task_id", EVENT_ORDER, ["status"])
    return points.select("task_id", "status", F.col("next.status").alias("next_status"),
                         (F.unix_micros("next.event_at") - F.unix_micros("event_at")).alias("micros"))


def task_status_flow(events: DataFrame) -> DataFrame:
    """Per status and the one that followed: stays, tasks, and the total and median hours (NULL where nothing followed)."""
    stays, step = status_stays(events), ["status", "next_status"]
    # Counted per task first, so that no task of the cluster sees all stays of a frequent step.
    tasks = stays.groupBy(*step, "task_id").agg(F.count(F.lit(1)).alias("n"), F.sum("micros").alias("micros"))
    totals = tasks.groupBy(*step).agg(F.sum("n").alias("n_stays"), F.count(F.lit(1)).alias("n_tasks"), (F.sum("micros") / _HOUR).alias("total_hours"))
    medians = exact_quantiles(stays.filter("next_status IS NOT NULL"), step, "micros", [("median", 0.5)])
    return totals.join(medians, step, "left").select(*step, "n_stays", "n_tasks", "total_hours", (F.col("median") / _HOUR).alias("median_hours"))


def overdue_tasks(events: DataFrame, health_provider: DataFrame) -> DataFrame:
    """Per provider, its open tasks older than their priority allows, as of the latest load; tasks without one share a row."""
    state = current_task_state(events).filter(~F.col("status").isin(*CLOSED))
    state = state.withColumn("priority", gut_priority(F.col("severity"), F.col("urgency"), F.col("trend")))
    limit = F.lit(AGE_LIMIT_BELOW)
    for lowest, days in reversed(AGE_LIMITS):
        limit = F.when(F.col("priority") >= lowest, days).otherwise(limit)
    age = F.unix_micros(events.agg(F.max("loaded_at")).scalar()) - F.unix_micros("first_event_at")
    late = state.filter(age > limit * F.lit(_DAY)).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_breaches"), F.max("priority").alias("max_priority"), F.min("first_event_at").alias("oldest_opened_at"))
    return late.join(health_provider.select("provider_id", "uf"), "provider_id", "left").select(
        "provider_id", "uf", "n_breaches", "max_priority", "oldest_opened_at")


# Reference SQL (DuckDB).
TASK_STATUS_FLOW_SQL = f"""
WITH e AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY {", ".join(f"{c} NULLS FIRST" for c in EVENT_ORDER)}) AS place
  FROM (SELECT DISTINCT * FROM task_events)),
b AS (SELECT *, lag(status) OVER (PARTITION BY task_id ORDER BY place) AS old FROM e),
s AS (
  SELECT task_id, status, lead(status) OVER w AS next_status, epoch_us(lead(event_at) OVER w) - epoch_us(event_at) AS micros
  FROM b WHERE place = 1 OR status IS DISTINCT FROM old WINDOW w AS (PARTITION BY task_id ORDER BY place))
SELECT status, next_status, count(*) AS n_stays, count(DISTINCT task_id) AS n_tasks, sum(micros) / {_HOUR} AS total_hours,
       median(micros) / {_HOUR} AS median_hours
FROM s GROUP BY status, next_status
"""

OVERDUE_TASKS_SQL = f"""
WITH s AS ({CURRENT_TASK_STATE_SQL}), p AS ({PRIORITIZE_TASKS_SQL}),
t AS (
  SELECT p.provider_id, p.priority, s.first_event_at, (SELECT max(loaded_at) FROM task_events) - s.first_event_at AS age
  FROM p JOIN s USING (task_id))
SELECT t.provider_id, any_value(uf) AS uf, count(*) AS n_breaches, max(priority) AS max_priority, min(first_event_at) AS oldest_opened_at
FROM t LEFT JOIN health_provider h ON t.provider_id = h.provider_id
WHERE epoch(age) > 86400 * CASE WHEN priority >= 64 THEN 180 WHEN priority >= 27 THEN 365 ELSE 730 END GROUP BY t.provider_id
"""
