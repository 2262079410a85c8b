"""Keep a wide table in sync with the CDC streams of a parent and a child table, using Spark."""

from changeloom.rules import SourceMapping, SyncRules, UpsertRule

__all__ = ["SourceMapping", "SyncRules", "UpsertRule"]
