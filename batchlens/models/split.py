"""Deterministic train/test split for ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def split_ratings(
    ratings: DataFrame, num_folds: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split ratings into training and test sets, with each user-item pair in exactly one.

    A pair goes to the test set if its ids are equal modulo ``num_folds``, which holds out about
    one in ``num_folds`` ratings for every user and every item.
    """
    is_test = F.pmod("user_id", num_folds) == F.pmod("item_id", num_folds)
    return ratings.where(~is_test), ratings.where(is_test)
