"""Corpus operators with production settings, exposed as functions of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.llm import piece_sampling, quality, toxicity
from batchlens.llm.detectors import PLAIN_DETECTORS
from batchlens.llm.language_model import stupid_backoff_scores
from batchlens.llm.mixing import Mix, Schedule, mix_sources
from batchlens.llm.personal_data import find_personal_data
from batchlens.llm.pieces import PieceModel
from batchlens.llm.tables import load_table
from batchlens.llm.text_dedup import near_duplicate_classes
from batchlens.llm.threshold_search import top_inner_products
from batchlens.llm.token_counts import count_tokens
from batchlens.llm.url_filters import UrlRule, filter_urls
from batchlens.llm.vector_dedup import near_duplicate_vectors
from batchlens.llm.vectors import quantize
from batchlens.operators.ordering import expand_runs
from batchlens.session import repartition_small_input

# Assigned to sources round-robin: decreasing, constant and increasing, with mean weights 3, 1 and 2.
CURRICULUM = (Schedule((4.5, 1.5)), Schedule((1.0, 1.0)), Schedule((0.5, 3.5)))

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th vector by quantised inner product."""
    embeddings = load_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_inner_products(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return near_duplicate_classes(_load_documents(spark, data_dir))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token count of each document."""
    return count_tokens(_load_documents(spark, data_dir), PieceModel.load()).select(
        "doc_id", "n_tokens"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1 and flag those that meet the keep threshold."""
    model, features_df = quality_model(spark, data_dir)
    return _predictions(
        features_df, model.score_features(F.col("features")), quality.KEEP_THRESHOLD
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and flag whether it decodes to the original text."""
    return encode_documents(_load_documents(spark, data_dir), "doc_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the training mix takes from each document, with positions."""
    plan = training_mix(load_table(spark, data_dir, "documents")).plan
    expanded = expand_runs(plan.withColumn("first", F.lit(0)), "first", "rows", "copy")
    return expanded.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "positions"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram model built from all other documents."""
    return stupid_backoff_scores(load_table(spark, data_dir, "documents"))


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count (cosine >= 0.9), connected component and keep flag."""
    return near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using URL rules and templates learned from them."""
    return filter_urls(load_table(spark, data_dir, "pages"), URL_RULES)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity from 0 to 1 and flag those classified as toxic."""
    score = toxicity_model(spark, data_dir).score()
    return _predictions(
        _load_documents(spark, data_dir), score, toxicity.TOXICITY_THRESHOLD
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest for the four base PII kinds."""
    base_kinds = [detector.kind for detector in PLAIN_DETECTORS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return find_personal_data(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def quality_model(
    spark: SparkSession, data_dir: str
) -> tuple[quality.QualityModel, DataFrame]:
    """Fit a quality model on the training labels and return it with the document features."""
    features_df = quality.extract_features(_load_documents(spark, data_dir))
    return (
        quality.fit_to_labels(
            features_df, _training_labels(spark, data_dir, "quality")
        ),
        features_df,
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit a toxicity model on the training labels in ``data_dir``."""
    docs = load_table(spark, data_dir, "documents")
    return toxicity.fit_toxicity(docs, _training_labels(spark, data_dir, "toxic"))


def training_mix(docs: DataFrame) -> Mix:
    """Build a mix with a budget of 1.5x the corpus word count and at most two epochs per source."""
    return mix_sources(docs, CURRICULUM, budget=1.5, max_epochs=2)


def encode_documents(docs: DataFrame, *key: str) -> DataFrame:
    """Encode with the default model into ``key``, ``piece_ids``, ``n_pieces`` and ``lossless``."""
    n_pieces = (
        F.coalesce(F.array_size("piece_ids"), F.lit(0)).cast("bigint").alias("n_pieces")
    )
    encoded = piece_sampling.encode(docs, PieceModel.load(), key)
    return encoded.select(*key, "piece_ids", n_pieces, "lossless")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(load_table(spark, data_dir, "documents"), "doc_id")


def _is_held_out() -> Column:
    """Flag a 20% holdout split by id hash. Null ids have no label and are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)


def _training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = load_table(spark, data_dir, "labels").where(~_is_held_out())
    return labels.select("doc_id", F.col(column).alias("label"))


def _predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
