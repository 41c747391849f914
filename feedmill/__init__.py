"""Spark jobs for the public event feed of a code-hosting site, from raw poll responses to metrics."""

__version__ = "0.1.0"
