"""Batch jobs.

A job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that also write
files take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable

JOBS: dict[str, Callable] = {}


def job(function: Callable) -> Callable:
    """Register a function as a CLI job under its own name."""
    JOBS[function.__name__] = function
    return function
