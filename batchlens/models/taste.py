"""Predict ratings from the global mean, user and item biases, and a latent factor dot product.

Training uses alternating least squares. Each side's normal equations are sums, so they are
partially aggregated before the shuffle, even for an item rated by every user. Unlike MLlib's ALS,
this fits biases, which carry most of the signal in sparse ratings, and supports 64-bit ids.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.operators.joins import lookup_join
from batchlens.sources.scratch import Snapshot, materialize, snapshot_stored_table
from batchlens.sources.sinks import FAIL_IF_EXISTS, write_table

_WEIGHTS_SCHEMA = "side string, id bigint, weights array<double>"


@dataclass(frozen=True)
class LatentFactorModel:
    """Matrix factorization model with user and item biases.

    ``users`` and ``items`` hold ``(id, weights)``: the bias followed by the latent factors. Ratings
    are scaled by their standard deviation (``spread``), so the same regularization penalties work
    for any rating scale.
    """

    mean: float | None
    spread: float | None
    lowest: float | None
    highest: float | None
    users: Snapshot
    items: Snapshot

    @classmethod
    def fit(
        cls,
        ratings: DataFrame,
        rank: int = 4,
        sweeps: int = 3,
        bias_penalty: float = 1.0,
        factor_penalty: float = 4.0,
    ) -> LatentFactorModel:
        """Fit ``rank`` factors to ``(user_id, item_id, rating)`` rows, one per user-item pair."""
        if sweeps < 1 or rank < 0 or min(bias_penalty, factor_penalty) <= 0:
            raise ValueError(
                "sweeps and penalties must be positive, and factors not negative"
            )
        training = materialize(
            ratings.select("user_id", "item_id", "rating"),
            mean=F.avg("rating"),
            spread=F.stddev_pop("rating"),
            lowest=F.min("rating"),
            highest=F.max("rating"),
        )
        mean = training.metrics["mean"] or 0.0
        stddev = training.metrics["spread"] or 1.0
        standardized = training.frame.withColumn(
            "rating", (F.col("rating") - mean) / stddev
        )
        penalties = [bias_penalty] + [factor_penalty] * rank
        init_weights = ", ".join(
            ["0D", *(f"xxhash64(user_id, {i}) / 1e19D" for i in range(rank))]
        )
        with_user_weights = standardized.withColumn(
            "weights", F.expr(f"array({init_weights})")
        )
        for sweep in range(1, sweeps + 1):
            items = _solve_side(with_user_weights, "item_id", penalties)
            users = _solve_side(
                _with_weights(standardized, items, "item_id"), "user_id", penalties
            )
            if sweep < sweeps:
                with_user_weights = _with_weights(standardized, users, "user_id")
        return cls(users=users, items=items, **training.metrics)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``(user_id, item_id)`` rows. Unseen ids get zero weights."""
        joined = _with_weights(pairs, self.users, "user_id", "_user", "left")
        joined = _with_weights(joined, self.items, "item_id", "_item", "left")
        factor_products = (
            "transform(_user, (weight, i) -> if(i > 0, weight * _item[i], 0))"
        )
        dot_product = f"aggregate({factor_products}, 0D, (total, term) -> total + term)"
        offset = F.expr(
            f"coalesce(_user[0], 0) + coalesce(_item[0], 0) + coalesce({dot_product}, 0)"
        )
        mean, stddev, min_rating, max_rating = (
            F.lit(x).cast("double") for x in self._scale()
        )
        predicted = F.least(F.greatest(mean + stddev * offset, min_rating), max_rating)
        return joined.select(*pairs.columns, predicted.alias("predicted"))

    def save(self, path: str, mode: str = FAIL_IF_EXISTS) -> None:
        """Save the model as a single Parquet table."""
        users = self.users.frame.selectExpr("'user' AS side", "*")
        items = self.items.frame.selectExpr("'item' AS side", "*")
        scale = users.sparkSession.range(1, numPartitions=1).select(
            F.lit("scale"), "id", F.lit(self._scale()).cast("array<double>")
        )
        write_table(users.union(items).union(scale), path, ["side"], mode)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatentFactorModel:
        """Load a saved model for prediction."""
        table = spark.read.schema(_WEIGHTS_SCHEMA).parquet(path)
        users, items = (
            snapshot_stored_table(table.where(F.col("side") == side).drop("side"))
            for side in ("user", "item")
        )
        return cls(*table.where("side = 'scale'").first()["weights"], users, items)

    def _scale(self) -> list[float | None]:
        return [self.mean, self.spread, self.lowest, self.highest]


def _with_weights(
    pairs: DataFrame,
    weights: Snapshot,
    key: str,
    output_col: str = "weights",
    how: str = "inner",
) -> DataFrame:
    return lookup_join(pairs, weights.rename(id=key, weights=output_col), [key], how)


def _solve_side(ratings: DataFrame, key: str, penalties: list[float]) -> Snapshot:
    """Solve a ridge regression per ``key``, given the other side's ``weights`` on each rating."""
    features = ["1D", *(f"weights[{i}]" for i in range(1, len(penalties)))]
    gram_terms = [
        f"sum({a} * {b})" for a, b in combinations_with_replacement(features, 2)
    ]
    rhs_terms = [f"sum({a} * (rating - weights[0]))" for a in features]
    sums = ratings.groupBy(key).agg(
        F.expr(f"array({', '.join(gram_terms + rhs_terms)}) AS sums")
    )
    weights = _ridge_solution(F.col("sums"), penalties)
    return materialize(sums.select(F.col(key).alias("id"), weights.alias("weights")))


def _ridge_solution(sums: Column, penalties: list[float]) -> Column:
    dim = len(penalties)
    rows, columns = np.triu_indices(dim)

    @F.pandas_udf("array<double>")
    def solve(equations: pd.Series) -> pd.Series:
        packed = np.stack(equations)
        gram = np.zeros((len(packed), dim, dim))
        gram[:, rows, columns] = gram[:, columns, rows] = packed[:, :-dim]
        solutions = np.linalg.solve(gram + np.diag(penalties), packed[:, -dim:, None])
        return pd.Series(list(solutions[..., 0]))

    return solve(sums)
