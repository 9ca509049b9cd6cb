import pytest
from hypothesis import HealthCheck, settings

from deskline.operators.joins import BROADCAST_LIMIT_KEY

settings.register_profile(
    "corpus",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def session(spark):
    """Create a session with few partitions, since each partition adds the overhead of a Python task."""
    small_session = spark.newSession()
    small_session.conf.set("spark.sql.shuffle.partitions", 3)
    small_session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    return small_session


@pytest.fixture(scope="session")
def shuffling(spark):
    """Create a session that forces large-input plans by disabling broadcast joins and partition coalescing."""
    shuffle_session = spark.newSession()
    shuffle_session.conf.set("spark.sql.shuffle.partitions", 3)
    shuffle_session.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
    shuffle_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    shuffle_session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffle_session.conf.set(BROADCAST_LIMIT_KEY, -1)
    return shuffle_session


@pytest.fixture(params=["session", "shuffling"])
def any_size(request):
    """Parametrize a test over both sessions to check that results do not depend on the query plan."""
    return request.getfixturevalue(request.param)
