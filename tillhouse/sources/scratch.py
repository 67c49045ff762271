"""Intermediate results in the shared folder that ``spark.checkpoint.dir`` names.

Unlike cached blocks, they survive the loss of any executor. They last until the application ends,
because the DataFrames that jobs return read from them lazily. Those of a :class:`Workspace` go as
soon as the job has no more use for them.
"""

import tempfile
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import run_concurrently, session_settings
from tillhouse.sources.files import Location, OwnFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Once a result is written, its upstream shuffle files are no longer needed.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Defaults to a temporary directory in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory accessible to all executors and return its URI."""
    return _create_managed_dir(spark, purpose).uri


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch directory and return a DataFrame that reads from it.

    This truncates the lineage like ``checkpoint()``. Because the copy is Parquet, later steps also
    benefit from column pruning, and the optimizer gets accurate size statistics.
    """
    return _write_and_read_back(rows, create_scratch_dir(rows.sparkSession, purpose))


def materialize_concurrently(**tables: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on independent DataFrames concurrently, each keyed by its purpose."""
    spark = next(iter(tables.values())).sparkSession
    writes = [partial(materialize, rows, purpose) for purpose, rows in tables.items()]
    return run_concurrently(spark, writes)


class Workspace:
    """Context manager that materializes a job's intermediate steps and deletes them on exit.

    Shuffle files are cleaned up after each step, so peak disk usage is roughly that of the largest
    step. Any DataFrame used after the ``with`` block must come from :meth:`result`.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[OwnFolder] = []

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *_: object) -> None:
        while self._folders:
            self._folders.pop().remove()

    def step(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows`` and retain the files until the ``with`` block exits."""
        self._folders.append(_create_managed_dir(self._spark, purpose))
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return _write_and_read_back(rows, self._folders[-1].uri)

    def keep_only_latest(self) -> None:
        """Delete all steps except the latest. Deleted steps must not be read afterwards."""
        while len(self._folders) > 1:
            self._folders.pop(0).remove()

    def result(self, rows: DataFrame, purpose: str) -> DataFrame:
        """Materialize ``rows`` and retain the files until the application exits."""
        with session_settings(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
            return materialize(rows, purpose)


def _create_managed_dir(spark: SparkSession, purpose: str) -> OwnFolder:
    scratch_dir = Location(spark, get_checkpoint_dir(spark)).new_folder(purpose)
    scratch_dir.remove_on_exit()
    return scratch_dir


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
