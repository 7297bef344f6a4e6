"""Report jobs registered by name. Each takes a SparkSession and a table source, which it does not modify."""

from lotline.analytics import batches, corrections, distribution, inventory, safety
from lotline.gold import activity, lineage
from lotline.models import anomalies, demand, dispatch, effects
from lotline.quality import diagnostics, status
from lotline.quality.history import trend_over_runs
from lotline.serving import dashboard, overview, reports
from lotline.silver import audit
from lotline.silver.history import site_change_history

_JOBS = (
    reports.worst_sae_with_release_lag,
    reports.shipments_wide,
    reports.shipment_volume_trend,
    reports.center_performance,
    reports.reorder_alerts,
    reports.rejected_batches,
    reports.sae_trend_by_product,
    reports.event_type_breakdown,
    reports.event_drillthrough,
    reports.site_receipts,
    overview.monthly_overview,
    dashboard.headline,
    dashboard.batch_release,
    dashboard.shipment_service,
    dashboard.cold_chain_by_season,
    dashboard.sae_rate_by_region_and_area,
    dashboard.centers_below_reorder_by_product,
    dashboard.sae_rate_year_over_year,
    dashboard.product_scorecard,
    batches.recall_trace,
    batches.accountability,
    batches.expiry_write_offs,
    corrections.severity_upgrades,
    corrections.withdrawn_releases,
    corrections.overdue_shipments,
    safety.last_shipment_before_event,
    safety.reporting_timeliness,
    safety.reporting_ratios,
    safety.batch_outliers,
    safety.duplicate_cases,
    safety.serious_event_clusters,
    inventory.shortage_episodes,
    inventory.days_of_cover,
    inventory.capacity_utilization,
    distribution.product_reach,
    distribution.transit_percentiles,
    effects.transit_delay_attribution,
    dispatch.excursion_risk,
    dispatch.transit_days,
    demand.product_demand_forecast,
    anomalies.stock_anomalies,
    audit.rule_metrics,
    audit.quarantine,
    audit.row_accounting,
    audit.typing_failures,
    site_change_history,
    lineage.safety_summary_lineage,
    activity.activity_calendar,
    diagnostics.raw_key_uniqueness,
    diagnostics.orphan_keys,
    diagnostics.extended_integrity,
    diagnostics.feed_freshness,
    diagnostics.damaged_files,
    trend_over_runs,
    status.check_status,
    status.logged_trend,
    status.logged_scorecard,
)

REPORTS = {job.__name__: job for job in _JOBS}
