"""Match registry facilities to trial sites by normalized name and country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from lotline.functions.parsing import normalize_name
from lotline.operators.joins import join_lookup
from lotline.operators.similarity import find_fuzzy_matches
from lotline.plans.tables import DerivedTables
from lotline.registry.studies import extract_study_locations
from lotline.sources.landed import read_landed

_LOCATION_KEY = ["name", "country"]


def study_places(responses_df: DataFrame) -> DataFrame:
    """Return the distinct locations in each study's current record, with normalized ``name`` and ``country``."""
    normalized_columns = {
        "name": normalize_name(col("facility")),
        "country": normalize_name(col("country")),
    }
    return (
        extract_study_locations(responses_df)
        .withColumns(normalized_columns)
        .drop("facility")
        .distinct()
    )


def site_places(sites_df: DataFrame) -> DataFrame:
    return sites_df.dropna(subset=["site_id"]).select(
        "site_id",
        col("status").alias("site_status"),
        normalize_name(col("site_name")).alias("name"),
        normalize_name(col("country")).alias("country"),
    )


def build_site_crossref(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the studies that list each site in the landed tables."""
    return aggregate_studies_per_site(*_read_landed_locations(spark, folder))


def match_misspelled_facilities(spark: SparkSession, folder: str) -> DataFrame:
    """Return candidate site matches for misspelled facility names in the landed tables."""
    return propose_site_matches(*_read_landed_locations(spark, folder))


def aggregate_studies_per_site(
    locations_df: DataFrame, sites_df: DataFrame
) -> DataFrame:
    """Return the total and enrolling study counts and the latest study update for each site.

    Studies are aggregated by location before the join to avoid fan-out when sites share a name.
    """
    location_stats_df = locations_df.groupBy(*_LOCATION_KEY).agg(
        count("*").alias("studies_total"),
        count_if(col("status") == "ENROLLING").alias("studies_enrolling"),
        F.max("last_update").alias("last_update"),
    )
    return (
        join_lookup(sites_df, location_stats_df, _LOCATION_KEY)
        .drop(*_LOCATION_KEY)
        .fillna(0)
    )


def propose_site_matches(locations_df: DataFrame, sites_df: DataFrame) -> DataFrame:
    """Fuzzy-match each unmatched facility name to all sites in the same country at an edit distance of 1 or 2."""
    site_names_df, facilities_df = (
        df.select(*_LOCATION_KEY).distinct() for df in (sites_df, locations_df)
    )
    matches_df = find_fuzzy_matches(
        facilities_df.join(site_names_df, _LOCATION_KEY, "left_anti"),
        site_names_df,
        "country",
        "name",
    )
    candidates_df = matches_df.withColumnsRenamed(
        {"probe": "facility", "known": "name"}
    )
    return candidates_df.join(sites_df, _LOCATION_KEY).select(
        "facility", "country", "site_id", "edit_distance"
    )


def _read_landed_locations(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    responses_df = read_landed(spark, folder, "clinical_registry")
    return study_places(responses_df), site_places(
        DerivedTables(spark, folder)["dim_site"]
    )
