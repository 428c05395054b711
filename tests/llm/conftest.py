import pytest


@pytest.fixture(scope="session")
def spark(spark):
    """Create a session without broadcast joins or partition coalescing, so small tables span multiple partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session
