"""Working space for intermediate results, in the shared folder named by `spark.checkpoint.dir`.

Results written here survive the loss of any executor. Each gets a new folder with a random name,
and they are the only folders that the library ever deletes.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from cardflow.session import observe_metrics
from cardflow.sources.files import Location

_scoped_scratch_folders: ContextVar[list["ScratchFolder"] | None] = ContextVar(
    "short_lived", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardflow-"))
    return sc.getCheckpointDir()


class ScratchFolder(Location):
    """A new, empty folder that is deleted when the application or the enclosing `scope` exits.

    With `lasting`, the folder outlives its scope and is kept until the application exits.
    """

    def __init__(self, spark: SparkSession, label: str, lasting: bool = False):
        super().__init__(
            spark, f"{_get_scratch_root(spark)}/cardflow-{label}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        scoped_folders = _scoped_scratch_folders.get()
        if lasting or scoped_folders is None:
            self._system.deleteOnExit(self._path)
        else:
            scoped_folders.append(self)

    def discard(self) -> None:
        self._system.delete(self._path, True)


@contextmanager
def scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    Streaming jobs wrap each micro-batch in a scope, so that they can run for months without
    filling the shared folder.
    """
    scoped_folders: list[ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.discard()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a scratch Parquet table and return a DataFrame that reads it back.

    This truncates lineage like `checkpoint()`, but the result still supports column pruning and
    predicate pushdown, and has accurate size statistics for join planning.
    """
    spark = rows.sparkSession
    path = ScratchFolder(spark, label).path
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, label: str, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Like `materialize`, but also return aggregate metrics computed in the same pass."""
    rows, observation = observe_metrics(rows, **metrics)
    return materialize(rows, label), observation.get
