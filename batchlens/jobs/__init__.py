"""File-to-file jobs. Each is a plain function and a subcommand of ``python -m batchlens``.

Jobs take their input paths followed by an output path. Jobs that reject rows return the reject
counts by reason.
"""

from batchlens.jobs import (
    family,
    integers,
    mail,
    matrix,
    ratings,
    stores,
    tables,
    text,
    tower,
    weather,
    web,
)
from batchlens.jobs.registry import JOBS

__all__ = [
    "JOBS",
    "family",
    "integers",
    "mail",
    "matrix",
    "ratings",
    "stores",
    "tables",
    "text",
    "tower",
    "weather",
    "web",
]
