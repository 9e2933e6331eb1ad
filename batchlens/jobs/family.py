"""Jobs that process child-parent files."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from batchlens.analytics.family import generations, flag_cyclic_links, find_grandparents
from batchlens.jobs.registry import RejectCounts, job
from batchlens.operators.quality import REASON_COLUMN, accepted, audit
from batchlens.records.family import validate_links, read_links
from batchlens.sources.sinks import REPLACE, write_delimited, write_table
from batchlens.sources.text import Paths


@job
def grandparent_pairs(
    spark: SparkSession, inputs: Paths, output: str, *, strict: bool = False
) -> RejectCounts:
    """Write tab-separated (grandchild, grandparent) pairs from "child parent" lines."""
    links = validate_links(read_links(spark, inputs))
    reject_counts = audit(links, strict)
    write_delimited(find_grandparents(accepted(links)), output, mode=REPLACE)
    return reject_counts


@job
def family_generations(
    spark: SparkSession, inputs: Paths, output: str, *, strict: bool = False
) -> RejectCounts:
    """Remove cyclic links from "child parent" lines and compute each person's generation.

    Writes three Parquet tables: links (valid and deduplicated), quarantine (rejected rows and
    cyclic links, with the reject reason) and generations.
    """
    validated = validate_links(read_links(spark, inputs))
    flagged = flag_cyclic_links(accepted(validated))
    cyclic = flagged.frame.where("circular").select(
        "child", "parent", F.lit("CIRCULAR")
    )
    rejected = validated.where(F.isnotnull(REASON_COLUMN)).select(
        "child", "parent", REASON_COLUMN
    )
    quarantine = rejected.union(cyclic)
    reject_counts = audit(quarantine, strict)
    tables = {
        "links": flagged.frame.where("NOT circular").drop("circular"),
        "quarantine": quarantine,
        "generations": generations(flagged),
    }
    for name, table in tables.items():
        write_table(table, f"{output}/{name}", mode=REPLACE)
    return reject_counts
