"""Every job with a SQL statement of its result agrees with DuckDB on the same tables.

Each job runs on the smallest data folder and on the folder of odd rows
(NULLs, repeated rows, repeated keys, orphans), and its rows are compared as a
keyed set with the DuckDB result of the reference SQL next to its code.
"""

from __future__ import annotations

import os

import pytest

from clinirank import jobs
from clinirank.plans import (
    access, cleaning, consolidation, coverage, crawl, directory, drift, locations, monthly_scores, negotiation, pricing, profiles, quality, ranking, ratings, recorded_search, registry,
    scoring, task_flow, tasks,
)
from clinirank.sources import api
from compare import assert_same_rows, duck
from folders import data_root

CASES = [
    ("clean_provider_tables", cleaning.ROWS_SET_ASIDE_SQL, ["table_name", "id"]),
    ("repair_locations", locations.REPAIR_LOCATIONS_SQL, ["co_cnes"]),
    ("task_status_flow", task_flow.TASK_STATUS_FLOW_SQL, ["status", "next_status"]),
    ("task_sla_breaches", task_flow.OVERDUE_TASKS_SQL, ["provider_id"]),
    ("consolidate_registry", consolidation.CONSOLIDATE_REGISTRY_SQL, ["establishment_id"]),
    ("specialty_access_by_municipality", access.SPECIALTY_ACCESS_SQL, ["municipio_id", "specialty_id"]),
    ("negotiation_targets", negotiation.NEGOTIATION_TARGETS_SQL, ["provider_id"]),
    ("backfill_monthly_scores", monthly_scores.MONTHLY_SCORES_SQL, ["month", "provider_id"]),
    ("search_recorded_scores", recorded_search.RECORDED_SEARCH_SQL, ["specialty_id", "provider_id"]),
    ("publish_provider_profiles", profiles.PROVIDER_PROFILES_SQL, ["provider_id"]),
    ("score_providers", scoring.PROVIDER_SCORE_SQL, ["provider_id"]),
    ("score_providers_documented", scoring.PROVIDER_SCORE_DOCUMENTED_SQL, ["provider_id"]),
    ("service_component", scoring.SERVICE_COMPONENT_SQL, ["provider_id"]),
    ("rating_component", scoring.RATING_COMPONENT_SQL, ["provider_id"]),
    ("cost_component", scoring.COST_COMPONENT_SQL, ["provider_id"]),
    ("cheap_specialty_count", scoring.CHEAP_SPECIALTY_COUNT_SQL, ["provider_id", "specialty_name"]),
    ("scored_providers", scoring.SCORED_PROVIDERS_SQL, ["provider_id"]),
    ("unscored_providers", scoring.UNSCORED_PROVIDERS_SQL, ["provider_id"]),
    ("top_providers", scoring.TOP_PROVIDERS_SQL, ["rank"]),
    ("score_histogram", scoring.SCORE_HISTOGRAM_SQL, ["bin"]),
    ("export_scores_csv", scoring.PROVIDER_SCORE_SQL, ["provider_id"]),
    ("preview_scored_providers", scoring.PREVIEW_SCORED_PROVIDERS_SQL, ["provider_id"]),
    ("provider_directory", directory.PROVIDER_DIRECTORY_SQL, ["provider_id"]),
    ("search_providers", directory.SEARCH_PROVIDERS_SQL, ["provider_id"]),
    ("search_providers_regex", directory.SEARCH_PROVIDERS_REGEX_SQL, ["provider_id"]),
    ("best_providers_by_state", ranking.BEST_PROVIDERS_BY_STATE_SQL, ["uf", "rank"]),
    ("best_providers_by_specialty", ranking.BEST_PROVIDERS_BY_SPECIALTY_SQL, ["specialty_id", "rank"]),
    ("rank_within_radius", ranking.RANK_WITHIN_RADIUS_SQL, ["rank"]),
    ("nearest_specialists", ranking.NEAREST_SPECIALISTS_SQL, ["rank"]),
    ("specialty_coverage_by_state", coverage.SPECIALTY_COVERAGE_BY_STATE_SQL, ["uf", "specialty_id"]),
    ("certification_mix_by_state", coverage.CERTIFICATION_MIX_BY_STATE_SQL, ["uf", "certification_id"]),
    ("score_summary_by_state", coverage.SCORE_SUMMARY_BY_STATE_SQL, ["uf"]),
    ("monthly_rating_trend", coverage.MONTHLY_RATING_TREND_SQL, ["uf", "month"]),
    ("specialty_mean_cost", pricing.SPECIALTY_MEAN_COST_SQL, ["specialty_name"]),
    ("specialty_price_index_by_state", pricing.SPECIALTY_PRICE_INDEX_BY_STATE_SQL, ["uf", "specialty_name"]),
    ("resent_price_lines", pricing.RESENT_PRICE_LINES_SQL, None),
    ("specialty_slug_mismatches", pricing.SPECIALTY_SLUG_MISMATCHES_SQL, ["specialty_name"]),
    ("describe_services_per_provider", pricing.DESCRIBE_SERVICES_PER_PROVIDER_SQL, None),
    ("describe_costs_by_specialty", pricing.DESCRIBE_COSTS_BY_SPECIALTY_SQL, ["specialty_name"]),
    ("number_service_rows", pricing.NUMBER_SERVICE_ROWS_SQL, ["id"]),
    ("prepare_registry", registry.PREPARE_REGISTRY_SQL, None),
    ("dedupe_registry", registry.DEDUPE_REGISTRY_SQL, ["co_cnes"]),
    ("state_share", registry.STATE_SHARE_SQL, ["uf"]),
    ("registry_quality_report", registry.REGISTRY_QUALITY_REPORT_SQL, ["check_name"]),
    ("duplicate_establishments", registry.DUPLICATE_ESTABLISHMENTS_SQL, ["norm_name", "zip_code"]),
    ("provider_name_slugs", registry.PROVIDER_NAME_SLUGS_SQL, ["provider_id"]),
    ("refresh_provider_master", registry.REFRESH_PROVIDER_MASTER_SQL, ["provider_id"]),
    ("flatten_states", api.FLATTEN_STATES_SQL, ["uf_id"]),
    ("flatten_municipalities", api.FLATTEN_MUNICIPALITIES_SQL, ["municipio_id"]),
    ("flatten_establishments", api.FLATTEN_ESTABLISHMENTS_SQL, ["provider_id"]),
    ("ingest_api_responses", api.INGEST_API_RESPONSES_SQL, ["response_id"]),
    ("crawl_failures", api.CRAWL_FAILURES_SQL, ["municipio_id", "page"]),
    ("reconcile_crawl_with_registry", crawl.RECONCILE_CRAWL_WITH_REGISTRY_SQL, ["provider_id"]),
    ("providers_by_region", crawl.PROVIDERS_BY_REGION_SQL, ["level", "region_id", "uf"]),
    ("export_establishments_by_state", api.FLATTEN_ESTABLISHMENTS_SQL, ["provider_id"]),
    ("current_task_state", tasks.CURRENT_TASK_STATE_SQL, ["task_id"]),
    ("prioritize_tasks", tasks.PRIORITIZE_TASKS_SQL, ["task_id"]),
    ("task_backlog_by_provider", tasks.TASK_BACKLOG_BY_PROVIDER_SQL, ["provider_id"]),
    ("score_drift_between_runs", drift.SCORE_DRIFT_SQL, ["provider_id"]),
    ("rating_summary", ratings.RATING_SUMMARY_SQL, ["provider_id"]),
    ("validate_provider_tables", quality.VALIDATE_PROVIDER_TABLES_SQL, ["table_name", "rule", "column_name", "bad_value"]),
]

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, sql, key):
    data_dir = os.path.join(data_root(), folder)
    result = getattr(jobs, name)(spark, data_dir)
    want = duck(data_dir).sql(sql).fetchall()
    assert_same_rows(result, want, result.columns, key)
