import threading
import time

import pytest
from shelfcast.session import build_session, cached, run_concurrently


def test_explicit_config_overrides_defaults(spark):
    key = "spark.sql.files.openCostInBytes"
    spark.conf.set(key, "7m")
    assert build_session().conf.get(key) == "7m"
    spark.conf.unset(key)
    assert build_session().conf.get(key) == "1m"


def test_actions_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def wait_then_return(value):
        barrier.wait()
        return value

    assert run_concurrently(
        spark, [lambda: wait_then_return(1), lambda: wait_then_return(2)]
    ) == [1, 2]


def test_failure_is_raised_only_after_other_actions_complete(spark):
    completed = []

    def run_slow_action():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, run_slow_action])
    assert completed


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory
