"""Spark session setup and shared scratch storage for intermediate results."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from pricelake.errors import MissingSettingError
from pricelake.sources.folders import Folder, escape_glob

_DEFAULT_CONF = {
    "spark.app.name": "pricelake",
    "spark.ui.enabled": "false",
    # Loads run the same small plans repeatedly. These settings let them reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_LISTING_THRESHOLD_KEY = "spark.sql.sources.parallelPartitionDiscovery.threshold"
_MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_CACHED_PLAN_PARTITIONING_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_conf_lock = Lock()
_active_conf_overrides: dict[tuple[str, str], tuple[int, str]] = {}


def build_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Return the active session or create one. Master and resource settings come from spark-submit."""
    spark = SparkSession.getActiveSession()
    return (
        spark
        or SparkSession.builder.config(
            map=_DEFAULT_CONF | dict(conf or {})
        ).getOrCreate()
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise MissingSettingError(
            "spark.checkpoint.dir must name a shared folder on a cluster"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pricelake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/pricelake-{uuid4().hex}"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage so that the result survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialise ``rows`` as a new Parquet table, at a scratch path by default, and read it back.

    Unlike a checkpoint, the table is compressed, gives the planner size statistics, and supports
    column pruning. Spark cleans up the write's shuffle files as soon as it finishes.
    """
    spark = rows.sparkSession
    path = path or new_scratch_path(spark)
    with _override_conf(spark, _SHUFFLE_CLEANUP_KEY, True):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` until the context exits. Lost partitions are recomputed from lineage."""
    with _override_conf(rows.sparkSession, _CACHED_PLAN_PARTITIONING_KEY, True):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def spread(rows: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, ahead of expensive processing."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if rows.rdd.getNumPartitions() < parallelism
        else rows
    )


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List files with one task per core instead of Spark's default of one task per path.

    With many small staged files, scheduling a task for each costs more than reading them.
    """
    return _override_conf(
        spark, _LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism
    )


def driver_side_listing(
    spark: SparkSession, source_dir: str
) -> AbstractContextManager[None]:
    """Disable parallel file listing while streaming from a locally mounted directory.

    Spark's file source lists the directory on the driver, then runs a job to fetch the status of
    each new file again. That only helps on remote storage, where the setting is left unchanged.
    """
    if not Folder(spark, source_dir).uri.startswith("file:"):
        return nullcontext()
    return _override_conf(spark, _LISTING_THRESHOLD_KEY, 2**31 - 1)


def concurrent_output_writers(
    spark: SparkSession, max_partitions: int
) -> AbstractContextManager[None]:
    """Let each task write to up to ``max_partitions`` partition directories concurrently.

    This avoids sorting the task's rows by partition. Spark falls back to sorting above the limit.
    """
    return _override_conf(spark, _MAX_CONCURRENT_WRITERS_KEY, max_partitions + 1)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: int | bool) -> Iterator[None]:
    """Temporarily override a config value. If threads overlap, the last to exit restores it."""
    key = spark._jsparkSession.sessionUUID(), name
    with _conf_lock:
        ref_count, original_value = _active_conf_overrides.get(key) or (
            0,
            spark.conf.get(name),
        )
        _active_conf_overrides[key] = ref_count + 1, original_value
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _conf_lock:
            ref_count, original_value = _active_conf_overrides.pop(key)
            if ref_count > 1:
                _active_conf_overrides[key] = ref_count - 1, original_value
            else:
                spark.conf.set(name, original_value)
