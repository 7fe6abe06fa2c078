"""Session setup, the shared scratch directory and helpers for running Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Settings that the query plans rely on. These can be changed at runtime.
PLAN_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so partition size in bytes understates row count skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Allow AQE to coalesce and split the partitions of cached relations too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

# Settings that only take effect when the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Most jobs share the generated staging code; keep it cached to avoid recompiling.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use a low zstd level to compress intermediate tables with negligible overhead.
_SCRATCH_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("promolens").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_defaults(builder.getOrCreate(), PLAN_SETTINGS)


def apply_defaults(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Apply ``settings`` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows`` in bytes, without triggering a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the estimated size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows)
        <= rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="promolens-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the data survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def write_through(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to Parquet and read it back so that downstream joins are planned on the actual size.

    Use this in loops: :func:`checkpoint` inherits the plan's size estimate, which compounds with each iteration.
    """
    path = scratch_folder(rows.sparkSession, label)
    rows.write.options(**_SCRATCH_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def summary_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few precomputed summary rows without triggering a job."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so that small jobs do not leave the cluster idle.

    All actions run to completion before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
