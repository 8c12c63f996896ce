"""Gap filling for sparse weekly series, so that row offsets correspond to week offsets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, lead, lit, row_number, when

from shelfcast.functions.calendar import WeekSpan, add_weeks, explode_weeks
from shelfcast.operators.demand import get_week_span
from shelfcast.session import get_shuffle_partitions


def fill_missing_weeks(
    series: DataFrame,
    weekly: DataFrame,
    key: str,
    measures: Sequence[str],
    span: WeekSpan,
) -> DataFrame:
    """Expand each row of ``series`` to every week of ``span``, zero-filling weeks missing from ``weekly``.

    Each observed week is exploded into the weeks up to the next observation. Only the sparse rows are
    shuffled, and the result stays partitioned by ``key`` for downstream window functions. Each series
    has one row per calendar week regardless of sales volume.
    """
    observed = weekly.filter(span.holds()).select(
        key, col("week_start").alias("_observed"), *measures
    )
    series_window = Window.partitionBy(key).orderBy("_observed")
    fill_bounds = {
        "_from": when(row_number().over(series_window) == 1, span.first).otherwise(
            col("_observed")
        ),
        "_to": coalesce(
            add_weeks(lead("_observed").over(series_window), -1), lit(span.last)
        ),
    }
    is_observed = col("week_start") == col("_observed")
    # Set the partition count explicitly: AQE would size partitions for the sparse input, not the dense output.
    num_partitions = get_shuffle_partitions(series.sparkSession)
    return (
        series.filter(lit(bool(span)))
        .repartition(num_partitions, key)
        .join(observed.repartition(num_partitions, key).hint("merge"), key, "left")
        .withColumns(fill_bounds)
        .withColumn("week_start", explode_weeks(col("_from"), col("_to")))
        .select(
            "week_start",
            key,
            *(
                when(is_observed, col(name)).otherwise(0).alias(name)
                for name in measures
            ),
            *(name for name in series.columns if name != key),
        )
    )


def dense_panel(
    weekly: DataFrame, catalog: DataFrame, span: WeekSpan | None = None
) -> DataFrame:
    """Return units and revenue for every catalog SKU and week, with category and category code if present.

    ``span`` defaults to the full week range of ``weekly``. Pre-launch weeks and products with no
    sales count as zero demand. SKUs not in the catalog are excluded.
    """
    span = get_week_span(weekly) if span is None else span
    products = catalog.select(
        *(
            name
            for name in ("sku_id", "category", "category_code")
            if name in catalog.columns
        )
    )
    return fill_missing_weeks(
        products, weekly, "sku_id", ["units_sold", "revenue"], span
    )
