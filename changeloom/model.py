"""Shared constants and terminology: record kinds, write types and common column groups.

* A *record* is one broker message. Rows with the same topic, partition and offset are duplicates.
* An *event* is a record that upserts or deletes a parent or a child within a transaction.
* A *session* is a sequence of one transaction's events, each within the session gap of the previous.
* A *write* is an operation that a session applies to the target table.
"""

PARENT_UPSERT = "parent_upsert"
CHILD_UPSERT = "child_upsert"
PARENT_DELETE = "parent_delete"
CHILD_DELETE = "child_delete"
UPSERT_KINDS = (PARENT_UPSERT, CHILD_UPSERT)
DELETE_KINDS = (PARENT_DELETE, CHILD_DELETE)
PARENT_KINDS = (PARENT_UPSERT, PARENT_DELETE)
CHILD_KINDS = (CHILD_UPSERT, CHILD_DELETE)
EVENT_KINDS = UPSERT_KINDS + DELETE_KINDS

TX_END = "tx_end"
TX_OTHER = "tx_other"
MARKER_KINDS = (TX_END, TX_OTHER)

MALFORMED = "malformed"
NOT_OBJECT = "not_object"
UNCLASSIFIED = "unclassified"
BAD_IMAGE = "bad_image"
NO_TX = "no_tx"
REJECT_KINDS = (MALFORMED, NOT_OBJECT, UNCLASSIFIED, BAD_IMAGE, NO_TX)

UPSERT = "UPSERT"
DELETE = "DELETE"
CLEAR = "CLEAR"

PARTITION_KEYS = ("topic", "partition_no")
POSITION_COLUMNS = (*PARTITION_KEYS, "offset_no")
ARRIVAL_ORDER = ("arrival_ts", *POSITION_COLUMNS)
SOURCE_ORDER = ("change_lsn", *ARRIVAL_ORDER)
SESSION_KEYS = ("tx_id", "close_ts")

NAME_COLUMNS = ("first_name", "last_name")
CHILD_COLUMNS = ("child_id", "info")
VALUE_COLUMNS = NAME_COLUMNS + CHILD_COLUMNS
TARGET_COLUMNS = ("sample_id", *VALUE_COLUMNS, "updated_at")
EVENT_COLUMNS = ("arrival_ts", "tx_id", "kind", "sample_id", *VALUE_COLUMNS)

# Columns of a write as published, and as passed to a sink. Writes apply in write_order per key.
ACTION_COLUMNS = (*SESSION_KEYS, "step", "write_type", "sample_id", *VALUE_COLUMNS)
WRITE_COLUMNS = ("write_order", "write_ts", "write_type", "sample_id", *VALUE_COLUMNS)
