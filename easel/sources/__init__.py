"""Readers of the landed tables and response log, and the writers of snapshots."""
