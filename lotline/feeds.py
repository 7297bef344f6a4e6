"""Schemas, keys, source systems and data quality rules for the seven source feeds."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

DROP = "drop"
WARN = "warn"

# Ingestion metadata. Sorting by these three columns in ascending order gives the arrival order.
LANDING_COLUMNS = {
    "landed_ts": "timestamp",
    "source_file": "string",
    "line_no": "bigint",
}
ARRIVAL_ORDER_COLUMNS = tuple(LANDING_COLUMNS)


def to_ddl(columns: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Rule:
    """A data quality rule given as a SQL predicate on typed rows. Failing rows are dropped or kept with a warning."""

    name: str
    condition: str
    action: str = DROP

    def holds(self) -> Column:
        """Return whether the row passes the rule. A condition that evaluates to null counts as a failure."""
        return expr(f"({self.condition}) IS TRUE")


@dataclass(frozen=True, eq=False)
class Feed:
    """A source feed definition. Values arrive as strings; ``columns`` maps each column to its silver type."""

    name: str
    system: str
    silver_table: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()

    @property
    def bronze_table(self) -> str:
        return f"bronze_{self.name}"

    @property
    def text_columns(self) -> dict[str, str]:
        return dict.fromkeys(self.columns, "string")

    @property
    def drop_rules(self) -> tuple[Rule, ...]:
        return tuple(rule for rule in self.rules if rule.action == DROP)


SITES = Feed(
    name="clinical_trial_sites",
    system="CTMS",
    silver_table="silver_sites",
    columns={
        "site_id": "string",
        "site_name": "string",
        "country": "string",
        "region": "string",
        "therapeutic_area": "string",
        "principal_investigator": "string",
        "activation_date": "date",
        "status": "string",
    },
    key=("site_id",),
)

PRODUCTS = Feed(
    name="drug_products",
    system="ERP",
    silver_table="silver_products",
    columns={
        "product_id": "string",
        "product_name": "string",
        "ndc_code": "string",
        "dosage_form": "string",
        "strength_mg": "int",
        "therapeutic_area": "string",
        "is_active": "boolean",
    },
    key=("product_id",),
)

CENTERS = Feed(
    name="distribution_centers",
    system="WMS",
    silver_table="silver_distribution_centers",
    columns={
        "dc_id": "string",
        "dc_name": "string",
        "country": "string",
        "region": "string",
        "capacity_units": "int",
    },
    key=("dc_id",),
)

BATCHES = Feed(
    name="drug_batches",
    system="MES",
    silver_table="silver_batches",
    columns={
        "batch_id": "string",
        "product_id": "string",
        "manufacture_date": "date",
        "expiry_date": "date",
        "batch_size_units": "int",
        "qc_status": "string",
        "qc_release_date": "date",
    },
    key=("batch_id",),
    rules=(
        Rule("valid_batch_id", "batch_id IS NOT NULL"),
        Rule("valid_qc_status", "qc_status IN ('Released', 'Quarantined', 'Rejected')"),
        Rule("expiry_after_manufacture", "expiry_date > manufacture_date", WARN),
    ),
)

SHIPMENTS = Feed(
    name="shipments",
    system="WMS",
    silver_table="silver_shipments",
    columns={
        "shipment_id": "string",
        "batch_id": "string",
        "dc_id": "string",
        "site_id": "string",
        "ship_date": "date",
        "received_date": "date",
        "quantity_units": "int",
        "carrier": "string",
        "temperature_excursion_flag": "boolean",
    },
    key=("shipment_id",),
    rules=(
        Rule("valid_ids", "shipment_id IS NOT NULL AND batch_id IS NOT NULL"),
        Rule("positive_quantity", "quantity_units > 0"),
        Rule("received_after_shipped", "received_date >= ship_date", WARN),
    ),
)

EVENTS = Feed(
    name="adverse_events",
    system="SAFETY_DB",
    silver_table="silver_adverse_events",
    columns={
        "event_id": "string",
        "batch_id": "string",
        "site_id": "string",
        "report_date": "date",
        "severity": "string",
        "event_type": "string",
        "patient_age_band": "string",
        "patient_sex": "string",
        "reconciled_flag": "boolean",
    },
    key=("event_id",),
    rules=(
        Rule("valid_event_id", "event_id IS NOT NULL"),
        Rule("valid_severity", "severity IN ('Mild', 'Moderate', 'Severe', 'SAE')"),
    ),
)

INVENTORY = Feed(
    name="inventory_snapshots",
    system="WMS",
    silver_table="silver_inventory_snapshots",
    columns={
        "snapshot_date": "date",
        "dc_id": "string",
        "product_id": "string",
        "on_hand_qty": "int",
        "reorder_point": "int",
    },
    key=("snapshot_date", "dc_id", "product_id"),
    rules=(Rule("non_negative_qty", "on_hand_qty >= 0"),),
)

FEEDS = (SITES, PRODUCTS, CENTERS, BATCHES, SHIPMENTS, EVENTS, INVENTORY)
