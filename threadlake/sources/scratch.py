"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A written table cuts lineage, survives the loss of any executor, lets later steps read single
columns, and gives the optimizer its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from threadlake.sources.files import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions default to a temp folder."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="threadlake-"))
    return context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return ``output`` if set, otherwise a unique path in the shared folder."""
    return (
        output
        or f"{get_shared_folder(spark)}/threadlake-output/{job_name}-{uuid.uuid4().hex}"
    )


class Workspace:
    """A temporary folder for intermediate tables, removed when its ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self.folder = ManagedFolder(
            spark, f"{get_shared_folder(spark)}/threadlake-{uuid.uuid4().hex}"
        )

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        self.folder.remove()

    def new_path(self) -> str:
        """Return an unused path inside the workspace."""
        return f"{self.folder.path}/{uuid.uuid4().hex}"

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` to Parquet and return a DataFrame that reads them back."""
        path = self.new_path()
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def stage_measured(
        self, rows: DataFrame, aggregate: Column
    ) -> tuple[DataFrame, float | None]:
        """Stage ``rows`` and compute one aggregate over them in the same pass."""
        observation = Observation()
        staged = self.stage(rows.observe(observation, aggregate.alias("value")))
        return staged, observation.get["value"]


_app_workspaces: dict[str, Workspace] = {}
_current_workspace: ContextVar[Workspace | None] = ContextVar(
    "staging_scope", default=None
)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and keep them until the ``staging_scope`` or the application ends."""
    return (_current_workspace.get() or _get_app_workspace(rows.sparkSession)).stage(
        rows
    )


def stage_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` like ``stage`` and count them in the same pass."""
    workspace = _current_workspace.get() or _get_app_workspace(rows.sparkSession)
    return workspace.stage_measured(rows, F.count("*"))


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[Workspace]:
    """Open a workspace used by all ``stage`` calls in the block. Write results before it exits."""
    with Workspace(spark) as workspace:
        token = _current_workspace.set(workspace)
        try:
            yield workspace
        finally:
            _current_workspace.reset(token)


def new_app_temp_path(spark: SparkSession) -> str:
    """Return an unused path in the shared folder that is removed when the application ends."""
    return _get_app_workspace(spark).new_path()


def _get_app_workspace(spark: SparkSession) -> Workspace:
    folder = get_shared_folder(spark)
    if folder not in _app_workspaces:
        _app_workspaces[folder] = workspace = Workspace(spark)
        workspace.folder.remove_at_exit()
    return _app_workspaces[folder]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block; lost partitions are recomputed."""
    try:
        rows.persist().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
