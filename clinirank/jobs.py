"""Job entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (``<table>.parquet``). Jobs
that publish something (score history, directory table, exports, reports)
write under the shared work folder (see ``clinirank.session.work_path``) and
return what they wrote, read back, so the caller's action does not recompute
the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinirank.plans import scoring
from clinirank.plans.score_runs import SCORE_COLUMNS, read_run, record_score_run
from clinirank.session import work_path
from clinirank.sources.files import write_csv
from clinirank.tables import read_table, read_tables

SCORE_INPUTS = ("provider_specialties", "provider_certification", "health_provider", "health_provider_services",
                "service_evaluation")


def _score_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return read_tables(spark, data_dir, *SCORE_INPUTS)


def dataset_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """Work-folder path for outputs derived from one data folder.

    Outputs of different data folders never mix: the folder's name and a hash
    of its full path name the subtree.
    """
    import hashlib
    import os

    norm = os.path.normpath(data_dir)
    tag = f"{os.path.basename(norm) or 'data'}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"
    return work_path(spark, "datasets", tag, *parts)


def history_path(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "tables", "provider_score")


def run_scoring(spark: SparkSession, data_dir: str, formula: str = "coded") -> DataFrame:
    """Score, append the run to the score history, write it as headed CSV, and return it."""
    scores = scoring.score_providers(_score_tables(spark, data_dir), formula)
    path = history_path(spark, data_dir) if formula == "coded" else dataset_path(
        spark, data_dir, "tables", "provider_score_documented"
    )
    run_id = record_score_run(scores, path)
    run = read_run(spark, path, run_id)
    write_csv(run.drop("run_id"), dataset_path(spark, data_dir, "exports", "score_runs", f"run_id={run_id}"))
    return run


# ---- scoring -------------------------------------------------------------------------------------------------


def score_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every listed provider, record the run in the score history and publish the directory with its scores."""
    run = run_scoring(spark, data_dir)
    _publish_directory(spark, data_dir, run)
    return run.select(*SCORE_COLUMNS)


def score_providers_documented(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score with the documented formula (mean ratings, per-specialty cost share)."""
    return scoring.score_providers(_score_tables(spark, data_dir), "documented")


def service_component(spark: SparkSession, data_dir: str) -> DataFrame:
    t = read_tables(spark, data_dir, "provider_specialties", "provider_certification", "health_provider")
    return scoring.service_component(t["provider_specialties"], t["provider_certification"], t["health_provider"])


def rating_component(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rating_component(read_table(spark, data_dir, "service_evaluation"))


def cost_component(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.cost_component(read_table(spark, data_dir, "health_provider_services"))


def cheap_specialty_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.cheap_specialty_count(read_table(spark, data_dir, "health_provider_services"))


def scored_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _score_tables(spark, data_dir)
    return scoring.scored_providers(t["health_provider"], scoring.score_providers(t))


def unscored_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.unscored_providers(_score_tables(spark, data_dir))


def top_providers(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    from clinirank.plans import ranking

    t = _score_tables(spark, data_dir)
    return ranking.top_providers(t["health_provider"], scoring.score_providers(t), k)


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    from clinirank.operators.profiling import histogram

    return histogram(scoring.score_providers(_score_tables(spark, data_dir)), "score", bins)


def export_scores_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scores as headed CSV files (replacing an earlier export) and return them read back."""
    from clinirank.sources.files import read_csv
    from clinirank.tables import SCHEMAS
    from pyspark.sql import types as T

    path = dataset_path(spark, data_dir, "exports", "provider_score_csv")
    write_csv(scoring.score_providers(_score_tables(spark, data_dir)), path)
    schema = T.StructType([f for f in SCHEMAS["provider_score"].fields if f.name in SCORE_COLUMNS])
    return read_csv(spark, path, schema)


# ---- directory, search and rankings ------------------------------------------------------------------------

RADIUS_POINT = (-13.0, -62.5)


def _scores(spark: SparkSession, data_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    t = _score_tables(spark, data_dir)
    t["specialties"] = read_table(spark, data_dir, "specialties")
    return t, scoring.score_providers(t)


def directory_path(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "tables", "provider_directory")


def provider_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score (recording the run), rebuild the directory from that run, store it, and return it."""
    return _publish_directory(spark, data_dir, run_scoring(spark, data_dir))


def _publish_directory(spark: SparkSession, data_dir: str, run: DataFrame) -> DataFrame:
    """Replace the stored directory by one with the scores of ``run``."""
    from clinirank.plans import directory
    from clinirank.sources.catalog import replace_table

    t = _score_tables(spark, data_dir)
    built = directory.provider_directory(
        t["health_provider"], run.select(*SCORE_COLUMNS), t["provider_specialties"],
        read_table(spark, data_dir, "specialties"),
    )
    replace_table(built, directory_path(spark, data_dir))
    return spark.read.parquet(directory_path(spark, data_dir))


def _directory(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import directory

    t, scores = _scores(spark, data_dir)
    return directory.provider_directory(t["health_provider"], scores, t["provider_specialties"], t["specialties"])


def search_providers(spark: SparkSession, data_dir: str, specialty: str = "cardiologia", online=True,
                     weekend=True, limit: int | None = None) -> DataFrame:
    """Exact-slug search; the directory is built only for providers listing the slug.

    Scores are still computed over every provider, since their scaling is
    global; the exact membership test on the joined slugs stays as the filter.
    """
    from clinirank.plans import directory

    t, scores = _scores(spark, data_dir)
    providers = t["health_provider"]
    if specialty is not None and specialty != directory.ANY:
        listing = directory.providers_listing(t["provider_specialties"], t["specialties"], specialty)
        providers = providers.join(listing, "provider_id", "left_semi")
    d = directory.provider_directory(providers, scores, t["provider_specialties"], t["specialties"])
    return directory.search_providers(d, specialty, online, weekend, limit)


def search_providers_regex(spark: SparkSession, data_dir: str, pattern: str = "ped", online=True,
                           weekend="any", limit: int | None = None) -> DataFrame:
    from clinirank.plans import directory

    return directory.search_providers_regex(_directory(spark, data_dir), pattern, online, weekend, limit)


def best_providers_by_state(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    from clinirank.plans import ranking

    t, scores = _scores(spark, data_dir)
    return ranking.best_providers_by_state(t["health_provider"], scores, k)


def best_providers_by_specialty(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    from clinirank.plans import ranking

    t, scores = _scores(spark, data_dir)
    return ranking.best_providers_by_specialty(t["health_provider"], scores, t["provider_specialties"],
                                               t["specialties"], k)


def rank_within_radius(spark: SparkSession, data_dir: str, lat0: float = RADIUS_POINT[0],
                       lon0: float = RADIUS_POINT[1], radius_km: float = 300.0, k: int = 20) -> DataFrame:
    from clinirank.plans import ranking

    t, scores = _scores(spark, data_dir)
    return ranking.rank_within_radius(t["health_provider"], scores, lat0, lon0, radius_km, k)


def nearest_specialists(spark: SparkSession, data_dir: str, lat0: float = RADIUS_POINT[0],
                        lon0: float = RADIUS_POINT[1], slug: str = "pediatria", k: int = 10) -> DataFrame:
    from clinirank.plans import ranking

    t, scores = _scores(spark, data_dir)
    return ranking.nearest_specialists(t["health_provider"], scores, t["provider_specialties"], t["specialties"],
                                       lat0, lon0, slug, k)


# ---- state summaries ---------------------------------------------------------------------------------------


def specialty_coverage_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import coverage

    t = read_tables(spark, data_dir, "health_provider", "provider_specialties", "specialties")
    return coverage.specialty_coverage_by_state(t["health_provider"], t["provider_specialties"], t["specialties"])


def certification_mix_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import coverage

    t = read_tables(spark, data_dir, "health_provider", "provider_certification", "certification")
    return coverage.certification_mix_by_state(t["health_provider"], t["provider_certification"], t["certification"])


def score_summary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import coverage

    t, scores = _scores(spark, data_dir)
    return coverage.score_summary_by_state(t["health_provider"], scores)


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import coverage

    t = read_tables(spark, data_dir, "service_evaluation", "health_provider")
    return coverage.monthly_rating_trend(t["service_evaluation"], t["health_provider"])


# ---- price lines -------------------------------------------------------------------------------------------


def _services(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "health_provider_services")


def specialty_mean_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import pricing

    return pricing.specialty_mean_cost(_services(spark, data_dir))


def specialty_price_index_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import pricing

    return pricing.specialty_price_index_by_state(_services(spark, data_dir), read_table(spark, data_dir, "health_provider"))


def resent_price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import pricing

    return pricing.resent_price_lines(_services(spark, data_dir))


def specialty_slug_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import pricing

    return pricing.specialty_slug_mismatches(_services(spark, data_dir), read_table(spark, data_dir, "specialties"))


def describe_services_per_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import pricing

    return pricing.describe_services_per_provider(_services(spark, data_dir))


def describe_costs_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import pricing

    return pricing.describe_costs_by_specialty(_services(spark, data_dir))


def approx_distinct_providers_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import pricing

    return pricing.approx_distinct_providers_by_specialty(_services(spark, data_dir))


def approx_cost_quantiles_by_specialty(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import pricing

    return pricing.approx_cost_quantiles_by_specialty(_services(spark, data_dir))


def number_service_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import pricing

    return pricing.number_service_rows(_services(spark, data_dir))


# ---- registry ----------------------------------------------------------------------------------------------

SEED = 42


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_raw")


def prepare_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import registry

    return registry.prepare_registry(_registry(spark, data_dir))


def dedupe_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import registry

    return registry.dedupe_registry(_registry(spark, data_dir))


def state_share(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import registry

    return registry.state_share(registry.dedupe_registry(_registry(spark, data_dir)))


def registry_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import registry

    return registry.registry_quality_report(_registry(spark, data_dir))


def duplicate_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import registry

    return registry.duplicate_establishments(registry.dedupe_registry(_registry(spark, data_dir)))


def provider_name_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import registry

    return registry.provider_name_slugs(read_table(spark, data_dir, "health_provider"))


def provider_master_root(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "tables", "health_provider")


def refresh_provider_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest registry versions into the provider table and store the result as a new version.

    The table is the stored one when a previous refresh exists, with providers
    that only the data folder has, else the data folder's. Re-running on the same inputs yields the same rows.
    """
    from clinirank.plans import registry
    from clinirank.sources.catalog import latest_snapshot, write_snapshot

    root = provider_master_root(spark, data_dir)
    current_path = latest_snapshot(spark, root)
    current = read_table(spark, data_dir, "health_provider")
    if current_path:
        known = spark.read.parquet(current_path)
        added = current.join(known.select("provider_id"), "provider_id", "left_anti")
        current = known.unionByName(added.select(known.columns))
    merged = registry.refresh_provider_master(current, registry.dedupe_registry(_registry(spark, data_dir)))
    return spark.read.parquet(write_snapshot(merged, root))


def build_provider_base(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = SEED) -> DataFrame:
    """Sample the registry into a provider table, store it, and return it."""
    from clinirank.plans import registry
    from clinirank.sources.catalog import replace_table

    path = dataset_path(spark, data_dir, "tables", "provider_base")
    replace_table(registry.build_provider_base(_registry(spark, data_dir), n, seed), path)
    return spark.read.parquet(path)


def sample_providers_stratified(spark: SparkSession, data_dir: str, n: int = 100, seed: int = SEED) -> DataFrame:
    from clinirank.operators.sampling import sample_stratified

    hp = read_table(spark, data_dir, "health_provider").select("provider_id", "uf")
    return sample_stratified(hp, "provider_id", ["uf"], n, seed)


def sample_providers_exact(spark: SparkSession, data_dir: str, n: int = 500, seed: int = SEED) -> DataFrame:
    from clinirank.operators.sampling import sample_exact

    hp = read_table(spark, data_dir, "health_provider").select("provider_id")
    return sample_exact(hp, "provider_id", n, seed)


# ---- landed API responses ----------------------------------------------------------------------------------


def _responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_responses")


def flatten_states(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.sources import api

    return api.flatten_states(_responses(spark, data_dir))


def flatten_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.sources import api

    responses = _responses(spark, data_dir)
    return api.flatten_municipalities(responses, api.flatten_states(responses))


def flatten_establishments(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.sources import api

    return api.flatten_establishments(_responses(spark, data_dir))


def ingest_api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every landed response, write the three location tables and quarantine the rest.

    Responses are read with the declared schema and deduplicated by
    response_id, so a response landed twice is processed once. Each body is
    parsed once: good responses are stored with their typed item arrays (no
    body text), bad ones with their body in the quarantine, and the three
    tables are flattened from the stored arrays.
    """
    from clinirank.sources import api
    from clinirank.sources.catalog import replace_table

    root = dataset_path(spark, data_dir, "ingest")
    parsed = api.parsed_items(_responses(spark, data_dir).dropDuplicates(["response_id"]))
    replace_table(parsed.drop("body"), f"{root}/parsed")
    landed = spark.read.parquet(f"{root}/parsed")
    good = landed.filter(F.col("outcome") == api.OK)
    replace_table(api.states_from_parsed(good), f"{root}/states")
    states = spark.read.parquet(f"{root}/states")
    replace_table(api.municipalities_from_parsed(good, states), f"{root}/municipalities")
    replace_table(api.latest_establishments(api.establishment_items_from_parsed(good)), f"{root}/establishments")
    bad = landed.filter(F.col("outcome") != api.OK).select("response_id", "outcome")
    replace_table(_responses(spark, data_dir).dropDuplicates(["response_id"]).join(bad, "response_id"),
                  f"{root}/quarantine")
    return landed.select("response_id", "endpoint", "outcome", "n_items")


def crawl_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.sources import api

    return api.crawl_failures(_responses(spark, data_dir))


def reconcile_crawl_with_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import crawl, registry
    from clinirank.sources import api

    return crawl.reconcile_crawl_with_registry(
        api.flatten_establishments(_responses(spark, data_dir)), registry.dedupe_registry(_registry(spark, data_dir))
    )


def providers_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import crawl
    from clinirank.sources import api

    return crawl.providers_by_region(read_table(spark, data_dir, "health_provider"),
                                     api.flatten_states(_responses(spark, data_dir)))


def export_establishments_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the crawled establishments as JSON Lines, one folder per uf_id, and return them read back."""
    from clinirank.sources import api
    from clinirank.sources.files import write_json_by
    from pyspark.sql import types as T

    path = dataset_path(spark, data_dir, "exports", "establishments_by_state")
    write_json_by(api.flatten_establishments(_responses(spark, data_dir)), path, "uf_id")
    schema = T.StructType([
        T.StructField("provider_id", T.LongType()), T.StructField("provider_name", T.StringType()),
        T.StructField("postcode", T.StringType()), T.StructField("municipio_id", T.StringType()),
        T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType()),
        T.StructField("uf_id", T.IntegerType()),
    ])
    return spark.read.schema(schema).json(path).select(*api.ESTABLISHMENT_COLUMNS)


# ---- broker tasks ------------------------------------------------------------------------------------------


def current_task_state(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import tasks

    return tasks.current_task_state(read_table(spark, data_dir, "task_events"))


def prioritize_tasks(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import tasks

    return tasks.prioritize_tasks(read_table(spark, data_dir, "task_events"))


def task_backlog_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import tasks

    t, scores = _scores(spark, data_dir)
    priorities = tasks.prioritize_tasks(read_table(spark, data_dir, "task_events"))
    return tasks.task_backlog_by_provider(priorities, t["health_provider"], scores)


# ---- dimensions and synthetic tables -----------------------------------------------------------------------


def build_specialty_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import synthetic

    return synthetic.build_specialty_dimension(read_table(spark, data_dir, "specialties"))


def build_certification_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    from clinirank.plans import synthetic

    return synthetic.build_certification_dimension(read_table(spark, data_dir, "certification"))


def assign_service_flags(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    from clinirank.plans import registry

    hp = read_table(spark, data_dir, "health_provider").select("provider_id")
    return registry.assign_service_flags(hp, "provider_id", seed)


def assign_specialties(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    from clinirank.plans import synthetic

    t = read_tables(spark, data_dir, "health_provider", "specialties")
    return synthetic.assign_specialties(t["health_provider"], t["specialties"], seed)


def synthesize_ratings(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    from clinirank.plans import synthetic

    return synthetic.synthesize_ratings(read_table(spark, data_dir, "health_provider"), seed)


def synthesize_costs(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate priced services; specialties listed without price parameters are written as a report."""
    from clinirank.plans import synthetic
    from clinirank.sources.catalog import replace_table

    t = read_tables(spark, data_dir, "provider_specialties", "specialties", "price_params", "health_provider")
    costs, missing = synthetic.synthesize_costs(t["provider_specialties"], t["specialties"], t["price_params"],
                                                t["health_provider"], seed)
    replace_table(missing, dataset_path(spark, data_dir, "reports", "specialties_without_price_params"))
    return costs


# ---- tables, constraints and loading -----------------------------------------------------------------------

CHECKED_TABLES = ("health_provider", "specialties", "certification", "provider_specialties", "provider_certification",
                  "health_provider_services", "service_evaluation")


def validate_provider_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary-key, not-null and foreign-key violations; write them as a report table and return it."""
    from clinirank.plans import quality
    from clinirank.sources.catalog import replace_table

    path = dataset_path(spark, data_dir, "reports", "constraint_violations")
    replace_table(quality.validate_provider_tables(read_tables(spark, data_dir, *CHECKED_TABLES)), path)
    return spark.read.parquet(path)


# ---- data set build and the whole batch run ----------------------------------------------------------------

DATASET_TABLES = ("health_provider", "specialties", "certification", "accommodation", "provider_specialties",
                  "provider_certification", "provider_accommodation", "health_provider_services", "service_evaluation")


def _write_dataset(spark: SparkSession, data_dir: str, seed: int, fraction: float) -> str:
    """Build the data set from the registry and label tables and write it as a data folder; returns it."""
    import uuid

    from clinirank.plans import dataset
    from clinirank.sources.catalog import replace_table
    from clinirank.tables import SCHEMAS, table_path

    built = dataset.build_dataset(
        _registry(spark, data_dir), read_table(spark, data_dir, "specialties"),
        read_table(spark, data_dir, "certification"), read_table(spark, data_dir, "price_params"),
        seed=seed, fraction=fraction,
    )
    out = dataset_path(spark, data_dir, "built", uuid.uuid4().hex)
    for name in DATASET_TABLES:
        cols = [f.name for f in SCHEMAS[name].fields]
        replace_table(built[name].select(*cols), table_path(out, name))
    return out


def _table_counts(spark: SparkSession, folder: str, names) -> DataFrame:
    from functools import reduce

    from clinirank.tables import table_path

    parts = [spark.read.parquet(table_path(folder, n)).select(F.lit(n).alias("table_name")) for n in names]
    return reduce(DataFrame.unionByName, parts).groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows"))


def build_dataset(spark: SparkSession, data_dir: str, seed: int = SEED, fraction: float = 0.5) -> DataFrame:
    """Build the provider data set from the registry; returns each written table with its row count."""
    out = _write_dataset(spark, data_dir, seed, fraction)
    return _table_counts(spark, out, DATASET_TABLES)


def end_to_end_refresh(spark: SparkSession, data_dir: str, seed: int = SEED, fraction: float = 0.5) -> DataFrame:
    """The whole batch run over a registry.

    Build the data set, score it and append the run to the score history,
    rebuild the stored directory from that run, export the scores as CSV, and
    write the constraint report. Returns each output with its row count.
    """
    from clinirank.plans import directory, quality
    from clinirank.sources.catalog import replace_table

    built = _write_dataset(spark, data_dir, seed, fraction)
    run = run_scoring(spark, built)
    t = read_tables(spark, built, "health_provider", "provider_specialties", "specialties", *CHECKED_TABLES)
    replace_table(
        directory.provider_directory(t["health_provider"], run.select(*SCORE_COLUMNS), t["provider_specialties"],
                                     t["specialties"]),
        directory_path(spark, built),
    )
    write_csv(run.select(*SCORE_COLUMNS), dataset_path(spark, built, "exports", "provider_score_csv"))
    replace_table(quality.validate_provider_tables({n: t[n] for n in CHECKED_TABLES}),
                  dataset_path(spark, built, "reports", "constraint_violations"))
    outputs = {
        "score_run": run,
        "provider_directory": spark.read.parquet(directory_path(spark, built)),
        "provider_score_csv": spark.read.options(header="true").csv(dataset_path(spark, built, "exports",
                                                                                "provider_score_csv")),
        "constraint_violations": spark.read.parquet(dataset_path(spark, built, "reports", "constraint_violations")),
    }
    from functools import reduce

    tables = _table_counts(spark, built, DATASET_TABLES).withColumnRenamed("table_name", "output")
    rest = reduce(DataFrame.unionByName, [df.select(F.lit(k).alias("output")) for k, df in outputs.items()])
    return tables.unionByName(rest.groupBy("output").agg(F.count(F.lit(1)).alias("n_rows")))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-provider rating totals as one batch aggregate (the streaming job keeps the same table)."""
    from clinirank.plans import ratings

    return ratings.rating_summary(read_table(spark, data_dir, "service_evaluation"))


def preview_scored_providers(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first n master-table providers by id with their scores, for a quick look after a run."""
    t = _score_tables(spark, data_dir)
    return scoring.preview(scoring.scored_providers(t["health_provider"], scoring.score_providers(t)), "provider_id", n)


def score_drift_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers whose score moved most between the two latest recorded runs, for broker review."""
    from clinirank.plans import drift

    return drift.score_drift(read_table(spark, data_dir, "provider_score"), read_table(spark, data_dir, "health_provider"))


# ---- recorded scores, profiles and network analyses --------------------------------------------------------


def consolidate_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all codes and versions of the registry into one golden record per real establishment."""
    from clinirank.plans import consolidation

    return consolidation.consolidate_registry(_registry(spark, data_dir))


def specialty_access_by_municipality(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every municipality and specialty: the nearest provider and how many lie within 50 km."""
    from clinirank.plans import access, registry

    t = read_tables(spark, data_dir, "health_provider", "provider_specialties", "specialties")
    return access.specialty_access(registry.dedupe_registry(_registry(spark, data_dir)), t["health_provider"], t["provider_specialties"], t["specialties"])


def negotiation_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each provider charges above the usual price of the same services in its state."""
    from clinirank.plans import negotiation

    return negotiation.negotiation_targets(_services(spark, data_dir), read_table(spark, data_dir, "health_provider"))


def backfill_monthly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stored score history month by month, replacing the months it covers, and return it."""
    from clinirank.plans import monthly_scores

    path = dataset_path(spark, data_dir, "tables", "monthly_score")
    monthly_scores.write_months(monthly_scores.monthly_scores(_score_tables(spark, data_dir)), path)
    return monthly_scores.read_months(spark, path)


def search_table_root(spark: SparkSession, data_dir: str) -> str:
    return dataset_path(spark, data_dir, "tables", "recorded_search")


def search_recorded_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the search table from the latest recorded scores, and return it whole."""
    from clinirank.plans import recorded_search

    t = read_tables(spark, data_dir, "provider_score", "health_provider", "provider_specialties", "specialties")
    ranked = recorded_search.ranked_by_specialty(t["provider_score"], t["health_provider"], t["provider_specialties"], t["specialties"])
    root = search_table_root(spark, data_dir)
    recorded_search.store_search_table(ranked, root, recorded_search.latest_run_number(t["provider_score"]))
    return recorded_search.read_search_table(spark, root)


def find_recorded(spark: SparkSession, data_dir: str, slug: str, online="any", weekend="any") -> DataFrame:
    """Answer one search from the stored table, which is built first if it is missing or older than the latest run."""
    from clinirank.plans import recorded_search

    root = search_table_root(spark, data_dir)
    if not recorded_search.is_current(spark, root, recorded_search.latest_run_number(read_table(spark, data_dir, "provider_score"))):
        search_recorded_scores(spark, data_dir)
    return recorded_search.search(recorded_search.read_search_table(spark, root), slug, online, weekend)


PROFILE_INPUTS = ("health_provider", "provider_specialties", "specialties", "health_provider_services", "provider_certification", "certification",
                  "provider_accommodation", "accommodation", "provider_score")


def publish_provider_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested JSON document per provider, one per line, replacing the last export, and return them read back."""
    from clinirank.plans import profiles

    path = dataset_path(spark, data_dir, "exports", "provider_profiles")
    profiles.provider_profiles(read_tables(spark, data_dir, *PROFILE_INPUTS)).write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(profiles.SCHEMA).json(path)


# ---- repairs and task times --------------------------------------------------------------------------------


def repair_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give every establishment of the registry usable coordinates, and say where they come from."""
    from clinirank.plans import locations, registry

    return locations.repair_locations(registry.dedupe_registry(_registry(spark, data_dir)))


def task_status_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long broker tasks stay in each status and where they go next."""
    from clinirank.plans import task_flow

    return task_flow.task_status_flow(read_table(spark, data_dir, "task_events"))


def task_sla_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open tasks older than their priority allows, per provider."""
    from clinirank.plans import task_flow

    return task_flow.overdue_tasks(read_table(spark, data_dir, "task_events"), read_table(spark, data_dir, "health_provider"))


def clean_provider_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean copies of the link, price and rating tables beside the rows set aside, and list the latter."""
    import uuid

    from clinirank.plans import cleaning

    root = dataset_path(spark, data_dir, "clean", uuid.uuid4().hex)
    tables = read_tables(spark, data_dir, "health_provider", *cleaning.REFERENCES.values(), *cleaning.CLEANED)
    cleaning.write_judged(tables, root)
    return cleaning.set_aside(spark, root)
