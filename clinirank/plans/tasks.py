"""Broker tasks: current state from the event log, and GUT priority.

The current state of a task is its latest event by event time, then load time,
then the remaining columns, so the result does not depend on arrival order: a
late event replaces the state only when it is the latest by that rule. The
priority is severity × urgency × trend (GUT), each 1–5; a level outside 1–5
makes the priority NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinirank.operators.numbering import dense_sequence

# Tie-break order for the latest event of a task.
EVENT_ORDER = ["event_at", "loaded_at", "status", "title", "severity", "urgency", "trend", "provider_id"]
EVENT_COLUMNS = ["task_id", "provider_id", "title", "severity", "urgency", "trend", "status", "event_at", "loaded_at"]
CLOSED = ("done", "cancelled")

# GUT level labels for levels 1 to 5.
SEVERITY_LABELS = ["none", "slight", "serious", "very serious", "extremely serious"]
URGENCY_LABELS = ["no hurry", "can wait a little", "as soon as possible", "fairly urgent", "immediate"]
TREND_LABELS = ["will not worsen", "worsens in the long term", "worsens in the medium term",
                "worsens in the short term", "worsens rapidly"]

PRIORITY_COLUMNS = ["task_id", "provider_id", "title", "severity", "urgency", "trend", "priority", "severity_label",
                    "urgency_label", "trend_label", "priority_rank"]


def latest_event(events: DataFrame) -> Column:
    """``max_by`` of the whole event row under the tie-break order (NULL lowest)."""
    row = F.struct(*[F.col(c) for c in EVENT_COLUMNS if c != "task_id"])
    return F.max_by(row, F.struct(*[F.col(c) for c in EVENT_ORDER]))


def current_task_state(events: DataFrame) -> DataFrame:
    """One row per task: its latest event, the number of distinct events and the first event time."""
    distinct = events.select(*EVENT_COLUMNS).distinct()
    state = distinct.groupBy("task_id").agg(
        latest_event(distinct).alias("_e"),
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_at").alias("first_event_at"),
    )
    return state.select("task_id", *[F.col(f"_e.{c}").alias(c) for c in EVENT_COLUMNS if c != "task_id"],
                        "n_events", "first_event_at")


def _label(col: str, labels: list[str]) -> Column:
    """Label of a level 1–5, NULL for anything else."""
    out = F.when(F.col(col) == F.lit(1), F.lit(labels[0]))
    for level, text in enumerate(labels[1:], start=2):
        out = out.when(F.col(col) == F.lit(level), F.lit(text))
    return out


def gut_priority(severity: Column, urgency: Column, trend: Column) -> Column:
    ok = [(x >= 1) & (x <= 5) for x in (severity, urgency, trend)]
    return F.when(ok[0] & ok[1] & ok[2], severity * urgency * trend).cast("int")


def prioritize(state: DataFrame) -> DataFrame:
    """Open tasks with priority, level labels and a rank (priority descending, NULL last, then task_id)."""
    open_tasks = state.filter(~F.col("status").isin(*CLOSED))
    scored = open_tasks.select(
        "task_id", "provider_id", "title", "severity", "urgency", "trend",
        gut_priority(F.col("severity"), F.col("urgency"), F.col("trend")).alias("priority"),
        _label("severity", SEVERITY_LABELS).alias("severity_label"),
        _label("urgency", URGENCY_LABELS).alias("urgency_label"),
        _label("trend", TREND_LABELS).alias("trend_label"),
    )
    ranked = dense_sequence(scored, [F.col("priority").desc_nulls_last(), F.col("task_id").asc()], out="priority_rank")
    return ranked.select(*PRIORITY_COLUMNS)


def prioritize_tasks(events: DataFrame) -> DataFrame:
    return prioritize(current_task_state(events))


def task_backlog_by_provider(priorities: DataFrame, health_provider: DataFrame, scores: DataFrame) -> DataFrame:
    backlog = priorities.filter(F.col("provider_id").isNotNull()).groupBy("provider_id").agg(
        F.count(F.lit(1)).alias("n_open_tasks"), F.max("priority").alias("max_priority")
    )
    return (
        backlog.join(health_provider.select("provider_id", "provider_name"), "provider_id", "left")
        .join(scores.select("provider_id", "score"), "provider_id", "left")
        .select("provider_id", "provider_name", "n_open_tasks", "max_priority", "score")
    )


CURRENT_TASK_STATE_SQL = """
WITH d AS (SELECT DISTINCT * FROM task_events),
r AS (
  SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY event_at DESC NULLS LAST, loaded_at DESC NULLS LAST,
           status DESC NULLS LAST, title DESC NULLS LAST, severity DESC NULLS LAST, urgency DESC NULLS LAST,
           trend DESC NULLS LAST, provider_id DESC NULLS LAST) AS rn,
         count(*) OVER (PARTITION BY task_id) AS n_events,
         min(event_at) OVER (PARTITION BY task_id) AS first_event_at
  FROM d
)
SELECT task_id, provider_id, title, severity, urgency, trend, status, event_at, loaded_at, n_events, first_event_at
FROM r WHERE rn = 1
"""

PRIORITIZE_TASKS_SQL = f"""
WITH s AS ({CURRENT_TASK_STATE_SQL}),
o AS (
  SELECT task_id, provider_id, title, severity, urgency, trend,
         CASE WHEN severity BETWEEN 1 AND 5 AND urgency BETWEEN 1 AND 5 AND trend BETWEEN 1 AND 5
              THEN severity * urgency * trend END AS priority,
         CASE WHEN severity BETWEEN 1 AND 5 THEN
           ['none', 'slight', 'serious', 'very serious', 'extremely serious'][severity] END AS severity_label,
         CASE WHEN urgency BETWEEN 1 AND 5 THEN
           ['no hurry', 'can wait a little', 'as soon as possible', 'fairly urgent', 'immediate'][urgency]
           END AS urgency_label,
         CASE WHEN trend BETWEEN 1 AND 5 THEN
           ['will not worsen', 'worsens in the long term', 'worsens in the medium term',
            'worsens in the short term', 'worsens rapidly'][trend] END AS trend_label
  FROM s WHERE status NOT IN ('done', 'cancelled')
)
SELECT *, row_number() OVER (ORDER BY priority DESC NULLS LAST, task_id) AS priority_rank FROM o
"""


def backlog_sql(score_sql: str) -> str:
    return f"""WITH p AS ({PRIORITIZE_TASKS_SQL}), s AS ({score_sql}),
b AS (SELECT provider_id, count(*) AS n_open_tasks, max(priority) AS max_priority FROM p
      WHERE provider_id IS NOT NULL GROUP BY provider_id)
SELECT b.provider_id, hp.provider_name, b.n_open_tasks, b.max_priority, s.score
FROM b LEFT JOIN health_provider hp ON b.provider_id = hp.provider_id
LEFT JOIN s ON b.provider_id = s.provider_id"""


def _score_sql() -> str:
    from clinirank.plans.scoring import PROVIDER_SCORE_SQL

    return PROVIDER_SCORE_SQL


TASK_BACKLOG_BY_PROVIDER_SQL = backlog_sql(_score_sql())
