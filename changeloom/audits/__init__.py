"""Audits of the feed, sessions and target that detect data loss or corruption in the sync."""
