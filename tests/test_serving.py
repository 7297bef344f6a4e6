from datetime import date

import pytest
from pyspark.sql.functions import lit
from lotline.erp.legacy import SEED_FOLDER
from lotline.functions.dates import Calendar
from lotline.gold.publish import publish, rebuild_gold
from lotline.gold.star import FACTS, GOLD_TABLES
from lotline.operators.frames import compute_table_totals
from lotline.registry.landing import land_registry
from lotline.serving import dashboard
from lotline.serving.export import ExportFailed, export_for_viewers, export_gold
from lotline.serving.overview import monthly_overview
from lotline.serving.slicers import Slicers, apply_slicers
from lotline.serving.views import publish_views
from lotline.warehouse import Warehouse, generate_scratch_schema_name
from tests.support import get_executed_plan, collect_sorted


@pytest.fixture(scope="module")
def gold(spark, small):
    warehouse = Warehouse.scratch(spark)
    rebuild_gold(warehouse, small)
    return warehouse


def test_empty_export_root_skips_export(spark, gold):
    schema = generate_scratch_schema_name()
    assert export_gold(spark, gold, "", schema) is None
    assert not spark.catalog.databaseExists(schema)


def test_export_refuses_to_overwrite_source_tables(spark, gold, folder):
    schema = gold.schema.strip("`")
    for root, target_schema in [
        (f"{gold.root}/", generate_scratch_schema_name()),
        (folder, schema),
        (folder, f"spark_catalog.{schema}"),
    ]:
        with pytest.raises(ValueError, match="of its own"):
            export_for_viewers(spark, gold, root, target_schema)


def test_viewer_export_fully_replaces_previous_unredacted_export(spark, gold, folder):
    schema = generate_scratch_schema_name()
    export_gold(
        spark,
        {table: gold[table].withColumn("stale", lit(1)) for table in GOLD_TABLES},
        folder,
        schema,
    )
    export = export_for_viewers(spark, gold, folder, schema)

    reader = spark.read.option("mergeSchema", True)
    sites_df = reader.parquet(f"{folder}/dim_site")
    assert sites_df.columns == gold["dim_site"].columns
    assert collect_sorted(sites_df.select("principal_investigator").distinct()) == [
        ("REDACTED",)
    ]
    assert reader.parquet(f"{folder}/fact_adverse_event").filter("is_serious").isEmpty()
    assert spark.catalog.getTable(export.name("dim_site")).tableType == "EXTERNAL"
    assert collect_sorted(
        export["serving_gold_safety_signal_summary"]
    ) == collect_sorted(gold["gold_safety_signal_summary"])


def test_views_serve_last_successful_export_and_reflect_schema_changes(
    spark, warehouse, folder
):
    def run_export(version, failing_tables=(), **extra_columns):
        tables = dict.fromkeys(
            GOLD_TABLES,
            spark.range(1)
            .select(lit(version).alias("version"))
            .withColumns(extra_columns),
        )
        tables |= {
            table: tables[table].selectExpr("version div 0 AS version")
            for table in failing_tables
        }
        return export_gold(spark, tables, f"{folder}/export", schema)

    def read_served_rows():
        view_dfs = (
            spark.newSession().sql(f"SELECT * FROM {warehouse.name(table)}")
            for table in GOLD_TABLES
        )
        return {
            tuple(df.first())
            for df in (*view_dfs, spark.read.parquet(f"{folder}/export/dim_site"))
        }

    schema = generate_scratch_schema_name()
    publish_views(warehouse, folder, run_export(1))
    with pytest.raises(ExportFailed, match="10 of 11"):
        run_export(2, failing_tables=["gold_supply_chain_kpis"])
    assert read_served_rows() == {(1,)}
    run_export(3, added=lit("new"))
    assert read_served_rows() == {(3, "new")}


def test_fact_files_are_clustered_by_date(spark, configure, warehouse, small):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    shipments_df = publish(spark, small, "fact_shipment", warehouse).select(
        "*", "_metadata.file_name"
    )
    march_files_df = (
        shipments_df.filter("ship_date BETWEEN '2026-03-01' AND '2026-03-31'")
        .select("file_name")
        .distinct()
    )
    assert (
        0
        < shipments_df.join(march_files_df, "file_name").count()
        < shipments_df.count() / 3
    )


def test_monthly_overview_uses_calendar_range_and_writes_date_dimension(
    spark, gold, warehouse
):
    calendar = Calendar(date(2026, 2, 10), date(2026, 3, 5))
    monthly_totals = collect_sorted(
        monthly_overview(spark, gold, calendar, warehouse),
        "calendar_month",
        "shipments_total",
    )
    assert [month for month, _ in monthly_totals] == [
        date(2026, 2, 1),
        date(2026, 3, 1),
    ]
    assert (
        sum(count for _, count in monthly_totals)
        == gold["fact_shipment"].filter(calendar.has("ship_date")).count()
    )
    assert warehouse["dim_date"].count() == 24


@pytest.mark.parametrize(
    ("slicers", "emptied"),
    [
        (Slicers(), set()),
        (Slicers(product="false"), set(FACTS)),
        (Slicers(center="false"), {"fact_shipment", "fact_inventory_snapshot"}),
        (Slicers(site="false"), {"fact_shipment", "fact_adverse_event"}),
        (Slicers(last_day=date(1999, 1, 1)), set(FACTS) - {"fact_batch_release"}),
        (Slicers(severities=[]), {"fact_adverse_event"}),
    ],
)
def test_slicer_filters_only_related_fact_tables(spark, gold, slicers, emptied):
    filtered_tables = apply_slicers(spark, gold, slicers)
    counts = collect_sorted(
        compute_table_totals({fact: filtered_tables[fact] for fact in FACTS})
    )
    assert counts == [
        (fact, 0 if fact in emptied else gold[fact].count()) for fact in sorted(FACTS)
    ]


def test_date_slicer_is_pushed_down_to_scan(spark, gold):
    plan = get_executed_plan(
        dashboard.headline(spark, gold, Slicers(first_day=date(2026, 1, 1)))
    )
    assert "GreaterThanOrEqual(ship_date,2026-01-01)" in plan
