"""The list of jobs, and the checks that come before any of them reads data."""

from __future__ import annotations

import functools
import inspect
from collections.abc import Callable

from pyspark.sql import SparkSession

from batchlens.sources.filesystem import Location
from batchlens.sources.text import listed

RejectCounts = dict[str, int]
Job = Callable[..., RejectCounts | None]

JOBS: dict[str, Job] = {}

# The parameters of jobs that name something to be read.
INPUT_PARAMETERS = (
    "inputs",
    "input_path",
    "data_dir",
    "counts",
    "partials",
    "ratings",
    "model",
)


def job(function: Job) -> Job:
    """Register a job as a command, and have it refuse an output folder that holds its input."""
    signature = inspect.signature(function)

    @functools.wraps(function)
    def checked(
        spark: SparkSession, *args: object, **kwargs: object
    ) -> RejectCounts | None:
        given = signature.bind(spark, *args, **kwargs).arguments
        output = Location(spark, given["output"])
        for name in INPUT_PARAMETERS:
            for path in listed(given.get(name, ())):
                if output.contains(Location(spark, path)):
                    raise ValueError(
                        f"the output folder {given['output']} holds the input {path}"
                    )
        return function(spark, *args, **kwargs)

    JOBS[function.__name__.replace("_", "-")] = checked
    return checked


def require_new_output(spark: SparkSession, output: str) -> None:
    """Fail at once, and not after reading the input, if the output folder exists."""
    if Location(spark, output).exists():
        raise FileExistsError(f"the output folder {output} already exists")
