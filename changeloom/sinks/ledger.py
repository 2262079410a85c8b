"""At-least-once delivery of numbered write batches, with crash recovery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from changeloom.sinks.target import Target
from changeloom.storage import FileSystemClient


class BatchLedger:
    """Tracks which batches have been applied to a target, using marker files in a folder.

    After a crash, applied batches may have no marker. They are then replayed in order, which is
    idempotent: the same values are written again, and a key's last delete is reapplied after its
    earlier upserts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._files = FileSystemClient(spark, path)

    def n_done(self) -> int:
        return int(self._files.last_name(f"{self._path}/[0-9]*") or 0)

    def deliver(self, batches: Sequence[DataFrame], target: Target) -> None:
        """Apply the pending batches. ``batches`` must be the full sequence, from the first on."""
        for index in range(self.n_done(), len(batches)):
            target.apply(batches[index])
            self._files.create_text(f"{self._path}/{index + 1:010d}", "")
