"""Queries over ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.analytics import affinity, holdout, item_scores
from batchlens.analytics.recommender import Recommender
from batchlens.incremental.ratings import CooccurrenceCounts, LatestRatings
from batchlens.incremental.store import (
    backfill,
    assign_batches_by_hash,
    assign_batches_by_order,
)
from batchlens.models import item_neighbours
from batchlens.models.split import split_ratings
from batchlens.models.taste import LatentFactorModel
from batchlens.records.ratings import get_max_ratings, filter_valid_ratings
from batchlens.sources.scratch import materialize, allocate_scratch_folder
from batchlens.sources.tables import load_table


def user_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each user's ratings into a sorted array."""
    return item_scores.user_vectors(_load_ratings(spark, data_dir))


def item_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid ratings, organised by item."""
    return item_scores.item_ratings(_load_ratings(spark, data_dir))


def item_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users who rated each pair of items."""
    return item_scores.item_cooccurrence(_load_ratings(spark, data_dir))


def partial_scores(
    spark: SparkSession, data_dir: str, to_sum: bool = False
) -> DataFrame:
    """Compute each rating's contribution to the user's item scores, before aggregation."""
    max_ratings = materialize(get_max_ratings(_load_ratings(spark, data_dir)))
    cooccurrence = materialize(item_scores.count_cooccurrence(max_ratings))
    return item_scores.partial_scores(cooccurrence, max_ratings, to_sum)


def total_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score items that co-occur with each user's rated items, including those already rated."""
    return item_scores.total_scores(partial_scores(spark, data_dir, to_sum=True))


def exclude_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's scores for the items they have not rated."""
    return item_scores.exclude_seen(
        total_scores(spark, data_dir), _load_ratings(spark, data_dir)
    )


def rank_unseen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all unrated candidate items for each user."""
    return Recommender.of(_load_ratings(spark, data_dir)).ranked()


def recommend_top_items(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top N recommendations for each user."""
    recommendations = Recommender.of(_load_ratings(spark, data_dir)).ranked(top_n)
    return recommendations.select("user_id", "rank", "item_id", "score")


def recommendation_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each user's top three recommendations by their top-contributing rated item."""
    return Recommender.of(_load_ratings(spark, data_dir)).explained()


def recommend_holdout_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-last-out hit rates for the recommender and a popularity baseline."""
    return holdout.holdout_hit_rate(_load_ratings(spark, data_dir))


def similar_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's ten nearest neighbours by Jaccard similarity of their raters."""
    return affinity.similar_items(_load_ratings(spark, data_dir))


def item_association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules from item pairs to a third item, with at least 50% confidence."""
    return affinity.association_rules(_load_ratings(spark, data_dir))


def approx_similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find user pairs with near-identical rated items; the approximate search may miss a few."""
    return affinity.similar_users(_load_ratings(spark, data_dir))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on the training split, save and reload it, then predict held-out ratings."""
    train_df, test_df = split_ratings(get_max_ratings(_load_ratings(spark, data_dir)))
    path = allocate_scratch_folder(spark, "taste-model").uri
    LatentFactorModel.fit(train_df).save(path)
    return LatentFactorModel.load(spark, path).predict(test_df)


def learned_top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten items per user from item neighbours learned on the training split."""
    train_df, _ = split_ratings(get_max_ratings(_load_ratings(spark, data_dir)))
    return item_neighbours.top_items(train_df)


def latest_ratings_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert out-of-order batches and return the latest rating per user and item."""
    ratings = load_table(spark, data_dir, "ratings")
    store = LatestRatings(spark, allocate_scratch_folder(spark, "latest-ratings").uri)
    return backfill(store, ratings, assign_batches_by_hash(ratings))


def cooccurrence_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build item co-occurrence counts incrementally from time-ordered batches of ratings."""
    ratings = load_table(spark, data_dir, "ratings")
    store = CooccurrenceCounts(
        spark, allocate_scratch_folder(spark, "cooccurrence").uri
    )
    return backfill(
        store, ratings, assign_batches_by_order(ratings, F.col("rated_epoch"))
    )


def _load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_ratings(load_table(spark, data_dir, "ratings"))
