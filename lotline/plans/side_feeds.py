"""Job for the ERP and registry side feeds: land new data, then update the tables derived from the landed files."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from lotline.erp.extract import add_extract, read_extracts
from lotline.erp.master import BATCH_MASTER_TABLE, merge_extract, reconcile
from lotline.feeds import BATCHES
from lotline.registry.landing import land_documents, read_responses
from lotline.registry.sites import (
    propose_site_matches,
    site_places,
    aggregate_studies_per_site,
    study_places,
)
from lotline.registry.studies import build_study_records
from lotline.session import run_concurrently, materialize
from lotline.warehouse import Warehouse

logger = logging.getLogger(__name__)

RECONCILIATION = "erp_mes_reconciliation"
STUDIES = "registry_studies"
SITE_STUDIES = "registry_site_crossref"
SITE_PROPOSALS = "registry_site_proposals"


class SideFeedsFailed(RuntimeError):
    """Raised when a side feed fails. ``errors`` maps each failed feed to its exception; any other is up to date."""

    def __init__(self, errors: Mapping[str, Exception]):
        super().__init__(f"Failed side feeds: {', '.join(errors)}.")
        self.errors = dict(errors)


def run_side_feeds(
    spark: SparkSession,
    schema: str,
    landing_root: str,
    erp_df: DataFrame | None = None,
    responses_df: DataFrame | None = None,
    warehouse_root: str | None = None,
) -> Warehouse:
    """Land the given data, if any, and update the ERP and registry tables from all landed files.

    The schema must contain the silver batches table and the site dimension. The feeds run concurrently, and
    failures are raised only after both have finished. The job is idempotent.
    """
    warehouse = Warehouse.open(spark, schema, warehouse_root)
    updaters: dict[str, Callable[[], None]] = {
        "ERP": lambda: _update_erp_tables(warehouse, landing_root, erp_df),
        "registry": lambda: _update_registry_tables(
            warehouse, landing_root, responses_df
        ),
    }
    errors = {}

    def try_update_feed(feed: str) -> None:
        try:
            updaters[feed]()
        except Exception as error:
            logger.exception("The %s feed failed.", feed)
            errors[feed] = error

    run_concurrently(spark, try_update_feed, updaters)
    if errors:
        raise SideFeedsFailed(errors)
    return warehouse


def _update_erp_tables(
    warehouse: Warehouse, landing_root: str, erp_df: DataFrame | None
) -> None:
    if erp_df is not None:
        add_extract(erp_df, landing_root)
    merge_extract(warehouse, read_extracts(warehouse.spark, landing_root))
    reconciliation_df = reconcile(
        warehouse[BATCH_MASTER_TABLE], warehouse[BATCHES.silver_table]
    )
    warehouse.overwrite(
        RECONCILIATION,
        reconciliation_df,
        "How each batch in the ERP compares with manufacturing's.",
    )


def _update_registry_tables(
    warehouse: Warehouse, landing_root: str, responses_df: DataFrame | None
) -> None:
    if responses_df is not None:
        land_documents(responses_df, landing_root)
    landed_df = materialize(read_responses(warehouse.spark, landing_root))
    warehouse.overwrite(
        STUDIES,
        build_study_records(landed_df, warehouse),
        "The current record of each registered study.",
    )
    locations_df = materialize(study_places(landed_df))
    sites_df = site_places(warehouse["dim_site"])
    warehouse.overwrite(
        SITE_STUDIES,
        aggregate_studies_per_site(locations_df, sites_df),
        "The registered studies that list each site.",
    )
    warehouse.overwrite(
        SITE_PROPOSALS,
        propose_site_matches(locations_df, sites_df),
        "Sites that misspelled facilities may mean.",
    )
