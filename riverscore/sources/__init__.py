"""Readers and writers: declared-schema scans, snapshots and dated reports."""
