import pytest


@pytest.fixture(scope="session")
def at_scale(spark):
    """A session with automatic broadcast joins and partition coalescing disabled, to mimic large-table query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session
