"""Scorecards: one document per SKU with its risk and forecast data, for downstream systems."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
)

from shelfcast import schemas


def build_sku_scorecards(
    risk: DataFrame, forecast: DataFrame, sku_ids: list[str] | None = None
) -> DataFrame:
    """Build a scorecard per scored SKU, optionally filtered to ``sku_ids``, with its forecast sorted by week."""
    if sku_ids is not None:
        risk = risk.filter(col("sku_id").isin(sku_ids))
    forecast_by_sku = forecast.groupBy("sku_id").agg(
        sort_array(collect_list(struct("week_start", "prediction"))).alias("forecast")
    )
    return (
        risk.join(forecast_by_sku, "sku_id", "left")
        .withColumn("forecast", coalesce("forecast", array()))
        .select(*schemas.SCORECARDS.names)
    )


def lookup_scorecards(requests: DataFrame, scorecards: DataFrame) -> DataFrame:
    """Join each request to its SKU's scorecard. For unknown SKUs, ``found`` is false and scorecard fields are null."""
    return (
        scorecards.withColumn("found", lit(True))
        .join(requests, "sku_id", "right")
        .fillna(False, subset=["found"])
        .select(*schemas.SCORE_RESPONSES.names)
    )
