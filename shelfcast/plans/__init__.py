"""Predefined queries. Each takes a Spark session and a directory of input tables and returns a DataFrame.

Queries that also write output accept ``out_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

from shelfcast.plans.baselines import (
    backtest_splits,
    baseline_backtest_all_origins,
    baseline_backtest_metrics,
    baseline_backtest_predictions,
    baseline_error_breakdown,
    best_baseline_per_sku,
    demand_features,
    dense_panel,
    forecast_state,
    recursive_mean_forecast,
    seasonal_naive_forecast,
)
from shelfcast.plans.dashboard import (
    dashboard_page,
    dashboard_refresh,
    decision_lists,
    facet_values,
    sku_scorecards,
    sku_timelines,
    view_action_counts,
)
from shelfcast.plans.estimates import (
    approx_customer_rollup,
    approx_demand_quantiles,
    approx_frequent_skus,
    approx_weekly_reach,
    forecast_intervals,
)
from shelfcast.plans.exploration import (
    category_weekly_trend,
    demand_intermittency,
    explore_demand,
    promotion_lift,
    sku_revenue_ranking,
    slow_movers,
    top_skus,
    top_skus_by_category,
    week_of_year_seasonality,
)
from shelfcast.plans.preparation import (
    anomaly_flags,
    clean_sales,
    inventory_by_sku,
    merge_weekly_batches,
    parse_sales_feed,
    recent_weekly_demand,
    sku_catalog,
    store_weekly_demand,
    weekly_demand,
)
from shelfcast.plans.quality import (
    data_quality_report,
    feed_reconciliation,
    foreign_key_violations,
    late_sales_restatement,
    master_key_conflicts,
    promotion_usage_check,
    sales_cleaning_audit,
    sales_column_profile,
    sales_key_check,
    stock_count_reconciliation,
)
from shelfcast.plans.risk import (
    action_lists,
    dead_stock,
    flag_agreement,
    risk_action_summary,
    risk_decision_backtest,
    risk_demand_sensitivity,
    risk_impact_summary,
    safety_stock_coverage,
    safety_stock_targets,
    score_inventory_risk,
    stock_rebalancing,
    stock_runout_projection,
    stock_transfers,
    store_risk_scoring,
    top_priorities,
)
from shelfcast.plans.updates import (
    demand_features_refresh,
    inventory_upsert,
    replanning_run,
    risk_rescore_after_recounts,
    weekly_demand_upsert,
)

__all__ = [
    "action_lists",
    "anomaly_flags",
    "approx_customer_rollup",
    "approx_demand_quantiles",
    "approx_frequent_skus",
    "approx_weekly_reach",
    "backtest_splits",
    "baseline_backtest_all_origins",
    "baseline_backtest_metrics",
    "baseline_backtest_predictions",
    "baseline_error_breakdown",
    "best_baseline_per_sku",
    "category_weekly_trend",
    "clean_sales",
    "dashboard_page",
    "dashboard_refresh",
    "data_quality_report",
    "dead_stock",
    "decision_lists",
    "demand_features",
    "demand_features_refresh",
    "demand_intermittency",
    "dense_panel",
    "explore_demand",
    "facet_values",
    "feed_reconciliation",
    "flag_agreement",
    "forecast_intervals",
    "forecast_state",
    "foreign_key_violations",
    "inventory_by_sku",
    "inventory_upsert",
    "late_sales_restatement",
    "master_key_conflicts",
    "merge_weekly_batches",
    "parse_sales_feed",
    "promotion_lift",
    "promotion_usage_check",
    "recent_weekly_demand",
    "recursive_mean_forecast",
    "replanning_run",
    "risk_action_summary",
    "risk_decision_backtest",
    "risk_demand_sensitivity",
    "risk_impact_summary",
    "risk_rescore_after_recounts",
    "safety_stock_coverage",
    "safety_stock_targets",
    "sales_cleaning_audit",
    "sales_column_profile",
    "sales_key_check",
    "score_inventory_risk",
    "seasonal_naive_forecast",
    "sku_catalog",
    "sku_revenue_ranking",
    "sku_scorecards",
    "sku_timelines",
    "slow_movers",
    "stock_count_reconciliation",
    "stock_rebalancing",
    "stock_runout_projection",
    "stock_transfers",
    "store_risk_scoring",
    "store_weekly_demand",
    "top_priorities",
    "top_skus",
    "top_skus_by_category",
    "view_action_counts",
    "week_of_year_seasonality",
    "weekly_demand",
    "weekly_demand_upsert",
]
