"""Batch jobs for topic publishing and table maintenance."""
