"""Queries over child-parent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from batchlens.analytics import family
from batchlens.records.family import filter_valid_links
from batchlens.sources.tables import load_table


def grandparent_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grandchild-grandparent pairs, with one row per path between them."""
    return family.find_grandparents(_load_links(spark, data_dir))


def sibling_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of full and half siblings with the number of parents they share."""
    return family.sibling_pairs(_load_links(spark, data_dir))


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each person, with the distance in generations."""
    return family.find_ancestors(_load_links(spark, data_dir))


def family_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person to a family: a connected component of the child-parent graph."""
    return family.find_families(_load_links(spark, data_dir))


def family_generations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's generation, excluding links that are part of a cycle."""
    return family.generations(family.flag_cyclic_links(_load_links(spark, data_dir)))


def _load_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_links(load_table(spark, data_dir, "family_links"))
