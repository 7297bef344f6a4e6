"""Parse raw registry responses and deduplicate them to the latest record per study.

Responses are parsed as VARIANT rather than with a fixed schema. A schema would silently coerce numbers to strings
and drop a whole response over one malformed element; here a field of the wrong type is simply null.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    lit,
    max_by,
    posexplode_outer,
    schema_of_variant,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from lotline.feeds import ARRIVAL_ORDER_COLUMNS
from lotline.functions.parsing import parse
from lotline.session import materialize
from lotline.sources.landed import read_landed
from lotline.warehouse import Warehouse

UNUSABLE_DOCUMENTS = "registry_unusable_documents"


def parse_study_entries(responses: DataFrame) -> DataFrame:
    """Explode each response's ``studies`` array, keeping one row for a response with no studies.

    ``is_usable`` is false if the response is not a JSON object with that array; ``doc`` is kept only in that case.
    For duplicate JSON keys, the last value is used. Spark's parser needs a session config for this, which is set here.
    """
    responses.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The explode ensures each response is parsed only once, however often the result is referenced.
    parsed_df = responses.withColumn(
        "studies", explode(array(_parse_studies_array(col("doc"))))
    )
    is_usable = col("studies").isNotNull()
    entry = col("entry")
    exploded_df = parsed_df.select(
        *ARRIVAL_ORDER_COLUMNS,
        is_usable.alias("is_usable"),
        when(~is_usable, col("doc")).alias("doc"),
        posexplode_outer("studies").alias("position", "entry"),
    )
    fields = {
        "study_id": _get_string_field(entry, "studyId"),
        "title": _get_string_field(entry, "title"),
        "status": _get_string_field(entry, "status"),
        "last_update": _get_string_field(entry, "lastUpdate"),
        "enrollment": _get_json_field(entry, "enrollment", "BIGINT", "int"),
        "locations": try_variant_get(entry, "$.locations", "array<variant>"),
    }
    return (
        exploded_df.withColumns(fields)
        .withColumn("last_update", parse("last_update", "date"))
        .drop("entry")
    )


def get_latest_studies(entries: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` from each study's latest entry, with its entry count as ``times_seen``.

    A later response may contain stale data, so entries are ordered by update date, with arrival order as a tiebreaker.
    """
    ordering_key = struct("last_update", *ARRIVAL_ORDER_COLUMNS, "position")
    return (
        entries.filter(col("study_id") != "")
        .groupBy("study_id")
        .agg(
            max_by(struct(*columns), ordering_key).alias("current"),
            count("*").alias("times_seen"),
        )
        .select("study_id", "current.*", "times_seen")
    )


def extract_study_locations(responses: DataFrame) -> DataFrame:
    """Return one row per location in each study's latest record, with its ``facility`` and ``country``."""
    studies = get_latest_studies(
        parse_study_entries(responses), "status", "last_update", "locations"
    )
    locations = studies.select(
        "study_id", "status", "last_update", explode("locations").alias("location")
    )
    fields = {
        name: _get_string_field(col("location"), name)
        for name in ("facility", "country")
    }
    return locations.withColumns(fields).drop("location")


def registry_studies(
    spark: SparkSession, folder: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Read the landed responses and return the latest record for each study."""
    return build_study_records(
        read_landed(spark, folder, "clinical_registry"),
        warehouse or Warehouse.scratch(spark),
    )


def build_study_records(responses: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the latest record per study, quarantining unusable responses in a table with their file and line number."""
    parsed_df = parse_study_entries(responses)
    with_counts_df = parsed_df.withColumn(
        "location_count", coalesce(array_size("locations"), lit(0))
    )
    entries = materialize(with_counts_df.drop("locations"))
    unusable_df = entries.filter("NOT is_usable").select(*ARRIVAL_ORDER_COLUMNS, "doc")
    comment = "Registry responses that hold no list of studies."
    warehouse.overwrite(UNUSABLE_DOCUMENTS, unusable_df, comment)
    return get_latest_studies(
        entries, "title", "status", "last_update", "enrollment", "location_count"
    )


def _parse_studies_array(doc: Column) -> Column:
    """Parse the ``studies`` array, returning null unless all of ``doc`` is valid JSON.

    Spark stops parsing after the first JSON value and ignores trailing text. To detect that, the document is
    wrapped in an array with its checksum, and is accepted only if the checksum is parsed as the second element.
    """
    checksum = xxhash64(doc)
    wrapped_doc = try_parse_json(
        concat(lit("["), doc, lit(","), checksum.cast("string"), lit("]"))
    )

    def extract_studies_if_valid(parsed: Column) -> Column:
        checksum_matches = try_variant_get(parsed, "$[1]", "bigint") == checksum
        return when(
            checksum_matches, try_variant_get(parsed, "$[0].studies", "array<variant>")
        )

    return get(transform(array(wrapped_doc), extract_studies_if_valid), 0)


def _get_json_field(
    parent: Column, name: str, json_type: str, target_type: str
) -> Column:
    path = f"$.{name}"
    type_matches = (
        schema_of_variant(try_variant_get(parent, path, "variant")) == json_type
    )
    return when(type_matches, try_variant_get(parent, path, target_type))


def _get_string_field(parent: Column, name: str) -> Column:
    return _get_json_field(parent, name, "STRING", "string")
