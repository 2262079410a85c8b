"""A versioned Parquet table with atomic commits.

Each change is written to a staging folder and renamed to the next version, e.g. ``v0000000007``.
The folder includes a small commit file, so the data and the record of its batch become visible
together. Nothing is overwritten, and if two writers race for the same version, one fails.
Like a streaming checkpoint, this requires a file system with atomic folder renames.
"""

import json
import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changeloom.storage import (
    FileSystemClient,
    Published,
    create_scratch_folder,
    scratch_scope,
    write_and_count,
)

# How long superseded versions are retained for active readers.
READER_GRACE = timedelta(hours=1)
# Minimum number of appended rows needed to justify rewriting a table.
MIN_ROWS_TO_REWRITE = 1_000_000

_COMMIT_FILE = "_commit.json"
_DRAFT = "_draft"


class IdempotencyKey(NamedTuple):
    """Identifies a batch so that duplicate deliveries can be detected."""

    sender: str
    batch_no: int


class Part(NamedTuple):
    """The data written by a single table version."""

    version: int
    n_rows: int


@dataclass(frozen=True)
class Commit:
    """A table snapshot at one version: a base part and the parts appended since."""

    version: int
    parts: list[Part]
    schema: dict
    done: dict[str, int]

    @property
    def base(self) -> Part:
        return self.parts[0]

    @property
    def appends(self) -> list[Part]:
        return self.parts[1:]

    def covers(self, idempotency_key: IdempotencyKey | None) -> bool:
        """Return whether the batch has already been committed."""
        return (
            idempotency_key is not None
            and idempotency_key.batch_no <= self.done.get(idempotency_key.sender, -1)
        )

    def is_overgrown(self) -> bool:
        """Return whether enough rows were appended, relative to the base, to justify compaction."""
        n_appended = sum(part.n_rows for part in self.appends)
        return n_appended >= max(self.base.n_rows // 2, MIN_ROWS_TO_REWRITE)


class FolderTable:
    """A versioned table in one folder. Skips batches whose idempotency key is already committed.

    A writer deletes the versions it published itself, ``READER_GRACE`` after they are superseded.
    Versions from earlier runs are kept; all but the head's version and parts can be expired.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark, path)
        self._seen: tuple[int | None, float] = None, 0
        self._publishing = threading.Lock()
        self._own: dict[int, Published] = {}
        self._superseded_at: dict[int, float] = {}

    def exists(self) -> bool:
        return self._last_version() is not None

    def head(self) -> Commit:
        if (head := self._head_if_any()) is None:
            raise FileNotFoundError(f"no table has been published in {self.path}")
        return head

    def read(self) -> DataFrame:
        return self.read_parts(self.head().parts)

    def read_parts(self, parts: Sequence[Part]) -> DataFrame:
        schema = StructType.fromJson(self._commit_at(parts[-1].version).schema)
        folders = (self._folder(part.version) for part in parts)
        return self.spark.read.schema(schema).parquet(*folders)

    def replace(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        self._commit(df, idempotency_key, lambda _, new_part: [new_part])

    def append(
        self, df: DataFrame, idempotency_key: IdempotencyKey | None = None
    ) -> None:
        """Append ``df``. An empty append to an existing table creates no new version."""
        self._commit(
            df,
            idempotency_key,
            lambda parts, new_part: (
                [*parts, new_part] if new_part.n_rows or not parts else parts
            ),
        )

    def substitute(self, df: DataFrame, parts: list[Part]) -> None:
        """Replace consecutive ``parts`` with ``df``, unless any were removed concurrently."""

        def replace_parts(current: list[Part], new_part: Part) -> list[Part]:
            if not set(parts) <= set(current):
                return current
            return [
                *current[: current.index(parts[0])],
                new_part,
                *current[current.index(parts[-1]) + 1 :],
            ]

        self._commit(df, None, replace_parts)

    def _last_version(self) -> int | None:
        """Return the latest version, or None if nothing has been committed.

        Streams create many versions, so probe forward from the cached version. List the folder
        only if that version is missing or later ones may have expired.
        """
        (version, cached_at), now = self._seen, time.monotonic()
        is_cache_fresh = (
            version is not None and now - cached_at < READER_GRACE.total_seconds()
        )
        if not (is_cache_fresh and self._files.exists(self._folder(version))):
            name = self._files.last_name(f"{self.path}/v[0-9]*")
            version = int(name.removeprefix("v")) if name else None
        while version is not None and self._files.exists(self._folder(version + 1)):
            version += 1
        self._seen = version, now
        return version

    def _head_if_any(self) -> Commit | None:
        version = self._last_version()
        return None if version is None else self._commit_at(version)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def _commit_at(self, version: int) -> Commit:
        fields = json.loads(
            self._files.read_text(f"{self._folder(version)}/{_COMMIT_FILE}")
        )
        return Commit(**fields | {"parts": [Part(*part) for part in fields["parts"]]})

    def _commit(
        self,
        df: DataFrame,
        idempotency_key: IdempotencyKey | None,
        update_parts: Callable[[list[Part], Part], list[Part]],
    ) -> None:
        if (
            idempotency_key
            and (head := self._head_if_any())
            and head.covers(idempotency_key)
        ):
            # Streaming state is saved as the batch is computed, so a replayed batch must still run.
            df.write.format("noop").mode("append").save()
            return

        with scratch_scope():
            staging = create_scratch_folder(self.spark, "_drafts", self.path)
            n_rows = write_and_count(df, f"{staging.path}/{_DRAFT}")
            with self._publishing:
                head = self._head_if_any() or Commit(-1, [], {}, {})
                commit = Commit(
                    version=head.version + 1,
                    parts=update_parts(head.parts, Part(head.version + 1, n_rows)),
                    schema=df.schema.jsonValue(),
                    done=head.done | dict([idempotency_key] if idempotency_key else []),
                )
                if commit.parts != head.parts:
                    commit_json = json.dumps(asdict(commit))
                    staging.create_text(
                        f"{staging.path}/{_DRAFT}/{_COMMIT_FILE}", commit_json
                    )
                    self._own[commit.version] = staging.publish(
                        _DRAFT, self._folder(commit.version)
                    )
                    self._expire(commit)

    def _expire(self, head: Commit) -> None:
        now = time.monotonic()
        for version in self._own.keys() - {part.version for part in head.parts}:
            if (
                now - self._superseded_at.setdefault(version, now)
                >= READER_GRACE.total_seconds()
            ):
                self._own.pop(version).remove()
                del self._superseded_at[version]
