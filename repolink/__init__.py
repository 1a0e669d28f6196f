"""Spark jobs that synchronize a project tracker, two code hosts and published documentation."""

__version__ = "0.1.0"
