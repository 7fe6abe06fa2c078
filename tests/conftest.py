import pytest

from promolens import TableStore, build_session
from promolens.warehouse.build import build_warehouse
from tests.edge_cases import FEEDS
from tests.support import RUN_AS_OF, data_dir, write_feeds
from tests.tangled import generate_dirty_feeds

# Test inputs are tiny, so fast JIT compilation matters more than optimized code.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Xmn1g -XX:+UseParallelGC "
        + FAST_JIT_OPTIONS,
        "spark.sql.shuffle.partitions": "8",
        "spark.buffer.pageSize": "2m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # DST transitions occur at midnight in this zone, which exposes any step that treats local times as instants.
        "spark.sql.session.timeZone": "America/Santiago",
    }
    session = build_session("local[8]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Override Spark settings for one test."""
    original_values = {}

    def apply_overrides(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_overrides
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing so small inputs stay spread over all shuffle partitions, like large ones."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture(scope="session")
def edge_dir(tmp_path_factory):
    """Return a folder containing the handwritten edge-case feeds."""
    return write_feeds(tmp_path_factory.mktemp("edge-cases"), **FEEDS)


@pytest.fixture(scope="session")
def tangled_dir(tmp_path_factory):
    """Return a folder containing random feeds with many ties and boundary values."""
    return write_feeds(
        tmp_path_factory.mktemp("tangled"), **generate_dirty_feeds(seed=1)
    )


@pytest.fixture(scope="session")
def edge_warehouse(spark, edge_dir, tmp_path_factory):
    """Return the location of a warehouse built from the edge-case feeds. Tests must not modify it."""
    location = str(tmp_path_factory.mktemp("warehouse"))
    build_warehouse(TableStore(spark, location), edge_dir, RUN_AS_OF)
    return location


@pytest.fixture(params=["edge", "tangled", "generated"])
def any_feeds(request, edge_dir, tangled_dir):
    """Parametrize a test over each set of feeds."""
    return {"edge": edge_dir, "tangled": tangled_dir, "generated": data_dir("sf0.01")}[
        request.param
    ]
