"""Job registry, grouped by job type. Each job takes ``(spark, source, **options)`` and returns a
DataFrame. See :class:`~tallyhouse.plans.run.Run` for the options."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tallyhouse.models import forecast, propensity, segments
from tallyhouse.plans import (
    backfill,
    csv_exchange,
    daily,
    dimensions,
    merge,
    monitoring,
    quarantine,
    reconcile,
)
from tallyhouse.reports.aftersales import complaints
from tallyhouse.reports.planning import forecasts, targets
from tallyhouse.reports.repurchase import acquisition, loyalty, monthly, rhythm
from tallyhouse.reports.sales import baskets, campaigns, rollups, summaries, to_date
from tallyhouse.reports.scorecard import overlap, penetration, quarterly
from tallyhouse.reports.sellers import membership, network, sharing
from tallyhouse.reports.traffic import conversion, funnels, sessions, visitors
from tallyhouse.streaming import sales, sellers, traffic

Job = Callable[..., DataFrame]

# The daily run: gated load jobs that export their rows and load them into a reporting table.
DAILY: tuple[Job, ...] = (
    dimensions.dim_brand_load,
    dimensions.dim_sku_load,
    dimensions.dim_barcode_load,
    dimensions.dim_category_load,
    dimensions.dim_spu_load,
    dimensions.platform_activity_load,
    dimensions.promotion_activities_load,
    monthly.brand_repurchase_monthly,
    monthly.barcode_repurchase_monthly,
    monthly.brand_level_gift_cells,
    loyalty.brand_repurchase_rates,
    loyalty.brand_repurchase_windows,
    loyalty.brand_return,
    rhythm.barcode_repurchase_gap,
    to_date.platform_mtd_ytd,
    to_date.barcode_mtd_ytd,
    rollups.order_rollup,
    summaries.barcode_sale_day,
    summaries.barcode_sale_month,
    summaries.brand_new_old_sales,
    summaries.platform_new_old_sales,
    visitors.uv_rollup,
    funnels.platform_traffic_by_level,
    funnels.platform_visit_by_login,
    funnels.brand_visit_funnel,
    funnels.brand_visit_funnel_agg,
    membership.seller_base_daily,
    membership.seller_level_changes,
    membership.platform_recruit,
    sharing.brand_sharer,
    complaints.brand_complaint_monthly,
    complaints.barcode_quality_complaint,
    forecasts.finance_forecast_next_month,
    targets.brand_month_target,
    targets.platform_recruit_target,
    penetration.sku_penetration_month_end,
    penetration.brand_penetration_latest,
    quarterly.brand_scorecard,
)

# Jobs that maintain their own tables in the output directory.
MAINTENANCE_JOBS: tuple[Job, ...] = (
    rollups.sales_cube,
    funnels.visit_funnel_cube,
    sessions.visit_sessions,
    membership.seller_level_history,
    daily.snapshot_archive,
    backfill.event_backfill,
    csv_exchange.csv_stage_round_trip,
    traffic.stream_hourly_uv,
    traffic.stream_event_ingest,
    sales.stream_daily_brand_sales,
    sellers.stream_seller_current,
    sellers.stream_level_changes,
)

# Jobs that return analysis results, which the CLI writes to a table named after the job.
ANALYSIS_JOBS: tuple[Job, ...] = (
    monthly.category_repurchase_monthly,
    monthly.first_order_line_flags,
    rhythm.user_barcode_rfm,
    rhythm.repurchase_gap_quantiles,
    acquisition.cohort_retention,
    acquisition.entry_product_value,
    to_date.mtd_ytd_backfill,
    to_date.top_barcodes_year_on_year,
    campaigns.promotion_sales,
    baskets.barcodes_bought_together,
    visitors.uv_rollup_approx,
    conversion.browse_to_purchase,
    membership.seller_level_flows,
    network.seller_upline_roots,
    network.seller_team_sales,
    complaints.barcode_complaint_rate,
    forecasts.forecast_accuracy,
    targets.target_attainment,
    targets.recruit_attainment,
    penetration.brand_penetration_by_level,
    penetration.brand_reach_daily,
    quarterly.barcode_launch_sales,
    overlap.brand_buyer_overlap_approx,
    forecast.brand_sales_forecast,
    propensity.repurchase_propensity,
    segments.buyer_rfm_clusters,
    quarantine.overlong_value_quarantine,
    monitoring.source_quality_audit,
    monitoring.latest_snapshot_lookback,
    monitoring.warehouse_freshness,
)

# Jobs that return a change log, which the CLI appends to a table named after the job.
CHANGE_LOG_JOBS: tuple[Job, ...] = (
    merge.order_snapshot_merge,
    merge.report_restatement,
    reconcile.event_reconcile,
)

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (*DAILY, *MAINTENANCE_JOBS, *ANALYSIS_JOBS, *CHANGE_LOG_JOBS)
}
