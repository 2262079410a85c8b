"""Immutable field mappings and merge rules for the sync, with no dependency on Spark."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta

from changeloom.model import CHILD_COLUMNS, VALUE_COLUMNS

DEFAULT_GAP = timedelta(seconds=5)


@dataclass(frozen=True)
class SourceMapping:
    """Case-sensitive topic suffixes and row-image field names for the source tables.

    Where several fields are listed, the first one that is present and non-null is used.
    A parent upsert falls back from ``parent_key`` to ``spare_upsert_key``; a delete does not.
    """

    parent_topic_ending: str = ".Samples"
    child_topic_ending: str = ".SamplesAdditionalInfo"
    marker_topic_ending: str = ".transaction"
    parent_key: tuple[str, ...] = ("id", "Id")
    spare_upsert_key: tuple[str, ...] = ("SampleId",)
    first_name: tuple[str, ...] = ("PatientFirstName", "patientFirstName")
    last_name: tuple[str, ...] = ("PatientLastName", "patientLastName")
    child_id: str = "Id"
    child_parent_key: str = "SampleId"
    info: str = "AdditionalInformation"


@dataclass(frozen=True)
class UpsertRule:
    """Controls when an upsert overwrites a column of an existing row.

    ``overwrite_when`` maps a value column to a Spark SQL condition on the incoming write, such as
    ``{"info": "child_id IS NOT NULL"}``; ``"true"`` always overwrites and ``"false"`` never does.
    An unlisted column is overwritten unless the new value is null. An upsert that inserts a row
    sets all of its columns, regardless of the rule.
    """

    overwrite_when: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_columns = sorted(set(self.overwrite_when) - set(VALUE_COLUMNS))
        if unknown_columns:
            raise ValueError(
                f"the upsert rule names unknown columns: {', '.join(unknown_columns)}"
            )

    @property
    def is_custom(self) -> bool:
        return bool(self.overwrite_when)

    def condition(self, column: str) -> str:
        return self.overwrite_when.get(column, f"{column} IS NOT NULL")


NULL_PRESERVING = UpsertRule()


@dataclass(frozen=True)
class SyncRules:
    """Controls how records are converted to writes and merged. All flags default to False.

    Attributes:
        gap: Inactivity gap after which a transaction's session closes.
        source: Topics and message fields to read values from.
        upsert: Conditions under which an upsert overwrites a stored value.
        markers: Include transaction markers in sessions, keeping those sessions open.
        per_sample: Emit writes for every sample in a session, not just the last one.
        matching_child: Merge a child with the parent only if it references the same sample.
        clear_child: Clear the child columns on a child delete instead of only touching the row.
        strict_values: Keep missing names and null notes as null instead of '' and 'null'.
        positive_keys: Count and drop upserts whose key is not positive.
        snapshot_children: Treat snapshot reads of the child table as upserts.
        lone_records: Give each change without a transaction id its own session.
    """

    gap: timedelta = DEFAULT_GAP
    source: SourceMapping = SourceMapping()
    upsert: UpsertRule = NULL_PRESERVING
    markers: bool = False
    per_sample: bool = False
    matching_child: bool = False
    clear_child: bool = False
    strict_values: bool = False
    positive_keys: bool = False
    snapshot_children: bool = False
    lone_records: bool = False

    def __post_init__(self) -> None:
        if self.gap <= timedelta(0):
            raise ValueError(f"the session gap must be positive, not {self.gap}")
        if self.clear_child and set(self.upsert.overwrite_when) & set(CHILD_COLUMNS):
            raise ValueError(
                "clear_child and the upsert rule cannot both govern the child columns"
            )


DEFAULT_RULES = SyncRules()
