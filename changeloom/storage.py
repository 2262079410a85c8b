"""File system utilities, shared scratch storage and DataFrame staging.

All operations use the Hadoop FileSystem API, so any path that Spark supports works here.
"""

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_active_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class FileSystemClient:
    """Client for the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_local(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the base name of the last glob match in sort order, or None if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class ManagedFolder(FileSystemClient):
    """A new, uniquely named folder. The library only moves or deletes folders created this way."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.path = unique_path(parent, prefix)
        self.make_folder(self.path)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._path(self.path))
        self._system.delete(self._path(self.path), True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path(self.path))

    def date_by_name(self, pattern: str) -> None:
        """Set increasing modification times on the files matching ``pattern``, in name order."""
        statuses = self._system.globStatus(self._path(f"{self.path}/{pattern}"))
        for mtime_seconds, status in enumerate(
            statuses, int(time.time()) - len(statuses)
        ):
            self._system.setTimes(status.getPath(), mtime_seconds * 1000, -1)

    def publish(self, name: str, destination: str) -> "Published":
        """Atomically rename the subfolder ``name`` to ``destination``, which must not exist."""
        src = self._path(f"{self.path}/{name}")
        dst = self._path(destination)
        renamed = not self.exists(destination) and self._system.rename(src, dst)
        # If the destination was created after the check, Hadoop nests the source folder inside it.
        if not renamed or self.exists(f"{destination}/{name}"):
            raise FileExistsError(
                f"cannot publish {destination}; is there another writer?"
            )
        return Published(self._spark, destination)


class Published(FileSystemClient):
    """A folder created by this run and renamed to its final path."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._root = path

    def remove(self, subfolder: str = "") -> None:
        """Delete the folder, or only ``subfolder`` if given."""
        self._system.delete(self._path(f"{self._root}/{subfolder}"), True)


def can_copy_from_local(spark: SparkSession) -> bool:
    """Whether Hadoop can copy from local disk. It cannot if ``fs.file.impl`` is the raw system."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    try:
        spark._jvm.org.apache.hadoop.fs.FileSystem.getLocal(hadoop_conf)
    except Py4JJavaError:
        return False
    return True


def unique_path(parent: str, prefix: str) -> str:
    return f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="changeloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(
    spark: SparkSession, prefix: str, parent: str | None = None
) -> ManagedFolder:
    """Create a temporary folder under ``parent``, which defaults to the shared folder.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise at application exit.
    """
    folder = ManagedFolder(spark, parent or get_shared_folder(spark), prefix)
    folder.remove_at_exit()
    if (scope := _active_scope.get()) is not None:
        scope.callback(folder.remove)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete all scratch folders created within the block."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


class Staged(NamedTuple):
    """A materialized DataFrame that is cheap to re-read, with its exact row count."""

    rows: DataFrame
    size: int


def as_staged(df: DataFrame) -> Staged:
    """Count and wrap a DataFrame that reads directly from storage and so needs no staging."""
    return Staged(df, df.count())


def write_and_count(df: DataFrame, path: str) -> int:
    """Write a DataFrame to a new Parquet folder and return the row count."""
    observation = Observation()
    df.observe(observation, count("*").alias("size")).write.parquet(path)
    return observation.get["size"]


def stage(df: DataFrame, read_session: SparkSession | None = None) -> Staged:
    """Write an intermediate result to a scratch folder and read it back.

    This truncates lineage in a way that survives executor loss, and lets later steps prune columns
    instead of parsing the payloads again. A micro-batch's session has adaptive query execution
    (AQE) disabled; pass the job's own session as ``read_session`` to use AQE downstream.
    """
    spark = read_session or df.sparkSession
    path = f"{create_scratch_folder(spark, 'stage').path}/rows"
    n_rows = write_and_count(df, path)
    return Staged(spark.read.schema(df.schema).parquet(path), n_rows)
