"""Weakly supervised crawler detection, without manual labels.

Crawlers that identify themselves in their user agent provide the labels for a classifier. It uses
only behavioural features, so it also detects crawlers that spoof a browser user agent. Features are
request ratios, independent of volume, to avoid misclassifying a proxy with many users as a
crawler.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import lookup_join
from batchlens.operators.ordering import running_totals
from batchlens.sources.scratch import Snapshot, materialize

# User agents that name a bot or HTTP library, contain a URL, or are a single product token.
CRAWLER_AGENT_PATTERN = (
    r"(?i)bot\b|crawl|spider|slurp|scrap|curl|wget|python|java/|https?://"
    r'|\A[a-z][\w.-]*/[\w.]+"?\z'
)

# Static assets that browsers fetch to render a page and text crawlers skip.
ASSET_PATH_PATTERN = r"(?i)\.(?:css|js|png|jpe?g|gif|svg|ico|webp|woff2?)\z"

NO_REFERER = '"-"'

# Each client's ratios are smoothed with this many average pseudo-requests, so that a user with
# only two requests does not look like an outlier.
PRIOR_REQUESTS = 20

_BEHAVIOUR_FEATURES = ("unreferred", "assets", "failed")


def client_behaviour(log: DataFrame) -> DataFrame:
    """Count each IP address's requests, in total and by category, over complete log lines."""
    user_agent = F.substring_index(F.rtrim("line"), ' "', -1)
    return (
        log.where(F.isnotnull("status"))
        .groupBy("remote_addr")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(user_agent.rlike(CRAWLER_AGENT_PATTERN)).alias("declared"),
            F.count_if(F.col("http_referer") == NO_REFERER).alias("unreferred"),
            F.count_if(F.col("page").rlike(ASSET_PATH_PATTERN)).alias("assets"),
            F.count_if(~F.col("valid")).alias("failed"),
        )
    )


def detect_crawlers(log: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return ``(remote_addr, requests, declared, probability, is_crawler)`` for each IP address.

    An address is ``declared`` if most of its requests have a crawler user agent. If all addresses
    have the same label, no model is trained and the label alone determines the result.
    """
    return _classify(_label_clients(log), threshold)


def held_out_recall(
    log: DataFrame, num_folds: int = 5, threshold: float = 0.5
) -> float | None:
    """Return the cross-validated recall on declared crawlers when their labels are masked.

    Each fold's crawlers are relabelled as undeclared and the model is refitted. Returns None if no
    address is declared.
    """
    clients = materialize(_label_clients(log)).frame
    sort_keys = [F.xxhash64("remote_addr"), "remote_addr"]
    declared = running_totals(
        clients.where("declared").select("remote_addr"), sort_keys, n=F.lit(1)
    )
    true_positives = 0
    for fold in range(min(num_folds, declared.rows)):
        held_out = declared.where(f"(n - 1) % {num_folds} = {fold}")
        flagged = lookup_join(clients, held_out, ["remote_addr"], "left", load=1)
        masked = flagged.withColumn("declared", F.expr("declared AND n IS NULL"))
        predictions = _classify(masked, threshold)
        true_positives += lookup_join(
            predictions.where("is_crawler"), held_out, ["remote_addr"], load=1
        ).count()
    return true_positives / declared.rows if declared.rows else None


def human_page_views(log: DataFrame, clients: DataFrame) -> DataFrame:
    """Return ``(page, pv, crawler_pv)``: human and crawler view counts for each page."""
    visits = (
        log.where("valid").groupBy("page", "remote_addr").agg(F.count("*").alias("n"))
    )
    crawlers = materialize(
        clients.where("is_crawler").select("remote_addr", "is_crawler")
    )
    return (
        lookup_join(visits, crawlers, ["remote_addr"], "left")
        .groupBy("page")
        .agg(
            F.expr("sum(if(is_crawler, 0, n)) AS pv"),
            F.expr("sum(if(is_crawler, n, 0)) AS crawler_pv"),
        )
    )


def _label_clients(log: DataFrame) -> DataFrame:
    return client_behaviour(log).withColumn(
        "declared", F.expr("declared * 2 > requests")
    )


def _classify(behaviour: DataFrame, threshold: float) -> DataFrame:
    clients = materialize(
        behaviour,
        declared=F.count_if("declared"),
        **{name: F.expr(f"avg({name} / requests)") for name in _BEHAVIOUR_FEATURES},
    )
    if clients.metrics["declared"] in (0, clients.rows):
        probability = F.col("declared").cast("double")
    else:
        probability = _fit_crawler_probability(clients)
    scored = clients.frame.withColumn("probability", probability)
    is_crawler = F.col("declared") | (F.col("probability") >= threshold)
    return scored.select(
        "remote_addr",
        "requests",
        "declared",
        "probability",
        is_crawler.alias("is_crawler"),
    )


def _fit_crawler_probability(clients: Snapshot) -> Column:
    """Predict ``declared`` from behaviour by logistic regression with balanced class weights."""
    smoothed_requests = F.col("requests") + PRIOR_REQUESTS
    features = [
        (F.col(name) + PRIOR_REQUESTS * clients.metrics[name]) / smoothed_requests
        for name in _BEHAVIOUR_FEATURES
    ]
    num_declared = clients.metrics["declared"]
    training_data = clients.frame.select(
        array_to_vector(F.array(features)).alias("features"),
        F.col("declared").cast("double").alias("label"),
        F.when(F.col("declared"), (clients.rows - num_declared) / num_declared)
        .otherwise(1.0)
        .alias("weight"),
    )
    model = LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(
        training_data
    )
    terms = (
        feature * float(coef) for feature, coef in zip(features, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
