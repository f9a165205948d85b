"""Scans, snapshots and loads of the sales tables."""
