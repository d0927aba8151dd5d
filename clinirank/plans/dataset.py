"""Turn a registry into the full provider data set.

The provider base is a state-proportional sample of the registry with service
flags; the specialty and certification dimensions are built from their label
tables and the accommodation dimension from its labels; each provider then gets
1–5 specialties, 1–4 certifications and 1–2 accommodations, priced services
for each specialty with price parameters, and one rating. Every table is
derived by Spark from the tables before it, with keyed draws, so the same seed
gives the same data set on any cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinirank.operators.numbering import dense_sequence
from clinirank.plans import registry, synthetic
from clinirank.session import stored


def _with_ids(df: DataFrame, order: list[str]) -> DataFrame:
    numbered = dense_sequence(df, [F.col(c).asc_nulls_last() for c in order], out="id")
    return numbered.select("id", *[c for c in df.columns])


def build_dataset(raw_registry: DataFrame, specialty_labels: DataFrame, certification_labels: DataFrame,
                  price_params: DataFrame, seed: int = 42, n: int | None = None,
                  fraction: float | None = 0.5) -> dict[str, DataFrame]:
    """The nine provider tables, as DataFrames named like the tables."""
    spark: SparkSession = raw_registry.sparkSession
    providers = registry.build_provider_base(raw_registry, n=n, seed=seed, fraction=None if n else fraction)
    # The tables below are built from this stored copy, so the registry is cleaned and sampled once.
    providers = stored(providers.withColumn("provider_created_at", F.current_timestamp()), "providers")
    specialties = synthetic.build_specialty_dimension(specialty_labels)
    certification = synthetic.build_certification_dimension(certification_labels)
    accommodation = synthetic.build_dimension(
        spark.createDataFrame([(x,) for x in synthetic.ACCOMMODATION_LABELS], "label string"),
        "label", "accommodation_id", "accommodation_name", "accommodation_denormalized_name",
    )
    ps = stored(synthetic.assign_subsets(providers, "provider_id", specialties, "specialty_id", 1, 5, seed,
                                         "specialties"), "provider-specialties")
    pc = synthetic.assign_subsets(providers, "provider_id", certification, "certification_id", 1, 4, seed,
                                  "certifications")
    pa = synthetic.assign_subsets(providers, "provider_id", accommodation, "accommodation_id", 1, 2, seed,
                                  "accommodations")
    costs, _missing = synthetic.synthesize_costs(ps.withColumn("id", F.lit(None).cast("long")), specialties,
                                                 price_params, providers, seed)
    ratings = synthetic.synthesize_ratings(providers, seed)
    return {
        "health_provider": providers,
        "specialties": specialties,
        "certification": certification.withColumn("certification_description", F.lit(None).cast("string")),
        "accommodation": accommodation,
        "provider_specialties": _with_ids(ps, ["provider_id", "specialty_id"]),
        "provider_certification": _with_ids(pc, ["provider_id", "certification_id"]),
        "provider_accommodation": _with_ids(pa, ["provider_id", "accommodation_id"]),
        "health_provider_services": _with_ids(costs, ["service_id"]),
        "service_evaluation": _with_ids(ratings, ["provider_id"]).withColumn("evaluated_at", F.current_timestamp()),
    }
