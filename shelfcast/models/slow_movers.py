"""Train a classifier on the buyers' slow-mover flags to find slow-moving SKUs they have missed."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from shelfcast.functions.calendar import (
    RECENT_WEEKS,
    WEEKS_PER_YEAR,
    WeekSpan,
    weeks_between,
)
from shelfcast.functions.numeric import clip_at_zero, total
from shelfcast.operators.flags import with_flag_indicators
from shelfcast.operators.inventory import with_stock_levels
from shelfcast.operators.relational import union_all
from shelfcast.schemas import STOCK_LEVEL_FIELDS
from shelfcast.session import run_concurrently
from shelfcast.sources.storage import materialize

FOLDS = 5

# Use strong regularisation because the features are highly correlated and the labels are noisy.
_FIT_PARAMS = {"regParam": 0.1, "tol": 1e-4}


def build_sku_profiles(
    weekly: DataFrame, catalog: DataFrame, stock: DataFrame, span: WeekSpan
) -> DataFrame:
    """Build a ``profile`` feature array for each catalog SKU from sales volume, recency and stock levels.

    Features are log-transformed so that a linear model can learn ratios such as weeks of cover.
    """
    quarter = span.tail(RECENT_WEEKS)
    year = span.tail(WEEKS_PER_YEAR)
    features = {
        "month_units": total("units_sold", where=span.tail(4).holds()),
        "quarter_units": total("units_sold", where=quarter.holds()),
        "year_units": total("units_sold", where=year.holds()),
        "quarter_selling_weeks": count_if(quarter.holds()),
        "idle_weeks": weeks_between(F.max("week_start"), lit(span.last)),
    }
    demand = (
        weekly.filter(year.holds())
        .groupBy("sku_id")
        .agg(*(expr.alias(name) for name, expr in features.items()))
    )
    skus = (
        catalog.select("sku_id")
        .join(demand, "sku_id", "left")
        .fillna({"idle_weeks": WEEKS_PER_YEAR})
        .fillna(0)
    )
    profile = array(
        *(log1p(clip_at_zero(name)) for name in (*features, *STOCK_LEVEL_FIELDS))
    )
    return with_stock_levels(skus, stock).select("sku_id", profile.alias("profile"))


def _score_fold(examples: DataFrame, fold: int) -> DataFrame:
    examples = examples.withColumn("features", array_to_vector(col("profile")))
    train = examples.filter(col("fold") != fold)
    held_out = examples.filter(col("fold") == fold)
    n_rows, n_flagged = train.agg(count("*"), total("flagged")).first()
    if n_flagged in (0, n_rows):
        # A classifier needs both classes in the training set, so fall back to the smoothed base rate.
        return held_out.select(
            "sku_id", "flagged", lit((n_flagged + 1) / (n_rows + 2)).alias("score")
        )
    predictions = (
        LogisticRegression(labelCol="flagged", **_FIT_PARAMS)
        .fit(train)
        .transform(held_out)
    )
    return predictions.select(
        "sku_id", "flagged", vector_to_array(col("probability"))[1].alias("score")
    )


def score_slow_movers(
    profiles: DataFrame, flags: DataFrame, n_folds: int = FOLDS
) -> DataFrame:
    """Estimate each SKU's out-of-fold probability of being flagged as a slow mover.

    SKUs are assigned to folds by a hash of their id, and each fold is scored by a logistic regression
    trained on the other folds. This prevents a SKU's own label from leaking into its score.
    """
    examples = materialize(
        with_flag_indicators(profiles, flags).select(
            "sku_id",
            "profile",
            col("slow_mover_flag").alias("flagged"),
            pmod(xxhash64("sku_id"), lit(n_folds)).alias("fold"),
        )
    )
    return union_all(
        run_concurrently(
            examples.sparkSession,
            (partial(_score_fold, examples, fold) for fold in range(n_folds)),
        )
    )
