"""Crash-safe outputs on any Hadoop file system. Existing outputs are never overwritten or deleted."""
