"""Readers and writers for change feeds, snapshots and results."""
