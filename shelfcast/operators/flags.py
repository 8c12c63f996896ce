"""Filter and encode the SKU flags that buyers set manually."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.operators.cleaning import fill_nulls_with_zero

STOCKOUT_RISK = "STOCKOUT_RISK"
SLOW_MOVER = "SLOW_MOVER"

# Maps each flag type to its 0/1 indicator column.
INDICATOR_COLUMNS = {STOCKOUT_RISK: "risk_flag_source", SLOW_MOVER: "slow_mover_flag"}


def filter_flags(flags: DataFrame, *flag_types: str) -> DataFrame:
    """Return the rows whose flag exactly matches one of ``flag_types``."""
    return flags.filter(col("flag").isin(*flag_types))


def with_flag_indicators(skus: DataFrame, flags: DataFrame) -> DataFrame:
    """Add a 0/1 indicator column per flag type. Duplicate flags do not fan out the join."""
    indicators = (
        filter_flags(flags, *INDICATOR_COLUMNS)
        .groupBy("sku_id")
        .agg(
            *(
                F.max((col("flag") == flag_type).cast("int")).alias(column)
                for flag_type, column in INDICATOR_COLUMNS.items()
            )
        )
    )
    return fill_nulls_with_zero(
        skus.join(indicators, "sku_id", "left"), list(INDICATOR_COLUMNS.values())
    )
