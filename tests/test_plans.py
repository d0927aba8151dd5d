"""Physical plans: no Python in the hot path, filters and columns reach the scan, one shuffle for the facts."""

from __future__ import annotations

import os

from clinirank import jobs
from clinirank.plans import ranking, scoring
from clinirank.tables import read_tables
from folders import data_root


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _folder():
    return os.path.join(data_root(), "sf0.001")


def test_score_plan_has_no_python_and_prunes_columns(spark):
    plan = _plan(jobs.score_providers_documented(spark, _folder()))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "provider_created_at" not in plan.split("FileScan")[1] if "FileScan" in plan else True


def test_facts_are_assembled_by_one_aggregate_over_a_union(spark):
    t = read_tables(spark, _folder(), *jobs.SCORE_INPUTS)
    facts = scoring.provider_facts(t["provider_specialties"], t["provider_certification"], t["health_provider"],
                                   t["health_provider_services"], t["service_evaluation"])
    optimized = facts._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Join") <= 1
    assert "Union" in optimized


def test_radius_filter_reaches_the_scan(spark):
    t = read_tables(spark, _folder(), "health_provider", *jobs.SCORE_INPUTS)
    df = ranking.rank_within_radius(t["health_provider"], scoring.score_providers(t), -13.0, -62.5, 300.0, 20)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(latitude), IsNotNull(longitude), GreaterThanOrEqual(latitude" in plan


def test_top_k_per_group_plans_a_group_limit(spark):
    t = read_tables(spark, _folder(), *jobs.SCORE_INPUTS)
    df = ranking.best_providers_by_state(t["health_provider"], scoring.score_providers(t), 5)
    assert "WindowGroupLimit" in _plan(df)


PLANNED_JOBS = [
    "score_providers_documented", "service_component", "rating_component", "cost_component", "cheap_specialty_count",
    "scored_providers", "unscored_providers", "top_providers", "score_histogram", "search_providers",
    "search_providers_regex", "best_providers_by_state", "best_providers_by_specialty", "rank_within_radius",
    "nearest_specialists", "specialty_coverage_by_state", "certification_mix_by_state", "score_summary_by_state",
    "monthly_rating_trend", "specialty_mean_cost", "specialty_price_index_by_state", "resent_price_lines",
    "specialty_slug_mismatches", "describe_services_per_provider", "describe_costs_by_specialty",
    "approx_distinct_providers_by_specialty", "approx_cost_quantiles_by_specialty", "number_service_rows",
    "prepare_registry", "dedupe_registry", "state_share", "registry_quality_report", "duplicate_establishments",
    "provider_name_slugs", "sample_providers_stratified", "sample_providers_exact", "flatten_states",
    "flatten_municipalities", "flatten_establishments", "crawl_failures", "reconcile_crawl_with_registry",
    "providers_by_region", "current_task_state", "prioritize_tasks", "task_backlog_by_provider",
    "build_specialty_dimension", "build_certification_dimension", "assign_service_flags", "assign_specialties",
    "synthesize_ratings", "synthesize_costs", "rating_summary", "preview_scored_providers",
]


def test_no_python_or_nested_loop_in_any_plan(spark):
    bad = {}
    for name in PLANNED_JOBS:
        plan = _plan(getattr(jobs, name)(spark, _folder()))
        found = [op for op in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct")
                 if op in plan]
        if found:
            bad[name] = found
    assert bad == {}


def test_scores_do_not_depend_on_row_order_or_partitioning(spark):
    t = read_tables(spark, _folder(), *jobs.SCORE_INPUTS)
    base = {r.provider_id: tuple(r) for r in scoring.score_providers(t).collect()}
    shuffled = {name: df.repartition(7).sortWithinPartitions(df.columns[-1]) for name, df in t.items()}
    again = {r.provider_id: tuple(r) for r in scoring.score_providers(shuffled).collect()}
    assert base == again
