"""Tests for the trained models: holdout accuracy, data leakage, and exact save/load round trips.

The forecast stage is tested with the standard 350 trees. The other tests train a dozen or fewer.
"""

import math
import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from shelfcast import plans, schemas
from shelfcast.models.slow_movers import score_slow_movers
from shelfcast.operators.backtesting import backtest, split_at_cutoff
from shelfcast.operators.features import MODEL_FEATURES
from shelfcast.operators.panel import dense_panel
from shelfcast.plans.sql import prepend_dependency_ctes
from shelfcast.sources.storage import materialize
from tests.comparing import connect_duckdb
from tests.making import make_df

CUTOFF = date(2025, 11, 3)

SINGLE_CORE_FIT_SCRIPT = """
import sys
from shelfcast.models.demand import ModelSettings, fit_demand_model
from shelfcast.session import build_session

rows = build_session("local[1]", {"spark.sql.shuffle.partitions": "3"}).read.parquet(sys.argv[1])
fit_demand_model(rows, ModelSettings(trees=3))(rows.where("copy = 0")).write.parquet(sys.argv[2])
"""


@pytest.fixture(scope="module")
def features(spark, small_dir):
    return materialize(plans.demand_features(spark, small_dir))


def assert_follows_recent_demand(forecast, features_statement, data_dir):
    query = f"""
        SELECT sku_id, avg(units_sold) AS units
        FROM {features_statement}
        WHERE week_start > (SELECT max(week_start) - 91 FROM {features_statement})
        GROUP BY sku_id
    """
    with connect_duckdb(data_dir) as connection:
        recent_demand = (
            connection.sql(prepend_dependency_ctes(query))
            .df()
            .set_index("sku_id")
            .units
        )
    forecast = forecast.toPandas()
    assert (
        len(forecast)
        == len(forecast.groupby(["week_start", "sku_id"]))
        == 8 * len(recent_demand)
    )
    assert forecast.prediction.between(0, math.inf, inclusive="left").all()
    assert (
        forecast.groupby("sku_id").prediction.sum().rank().corr(recent_demand.rank())
        >= 0.8
    )
    assert 0.3 <= forecast.prediction.mean() / recent_demand.mean() <= 1.5


def test_sku_label_does_not_leak_into_its_own_score(spark):
    profiles_df = make_df(
        spark,
        "sku_id string, profile array<double>",
        [(str(n), [n, n % 3]) for n in range(40)],
    )

    def compute_scores(*flagged_skus):
        flags_df = make_df(
            spark,
            "sku_id string, flag string",
            [(str(n), "SLOW_MOVER") for n in flagged_skus],
        )
        return dict(
            score_slow_movers(profiles_df, flags_df).select("sku_id", "score").collect()
        )

    without_flag = compute_scores(*range(10))
    with_flag = compute_scores(*range(10), 39)
    assert with_flag["39"] == pytest.approx(without_flag["39"])
    assert with_flag != pytest.approx(without_flag)
    assert all(0 < score < 0.1 for score in compute_scores().values())
