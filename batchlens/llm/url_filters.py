"""URL filtering with explicit allow/block rules and a per-host tree of path templates.

The tree is built one path segment at a time, for all hosts at once. Numbers, long hexadecimal ids
and rare segments are replaced by the wildcard ``*``. Sibling branches with statistically similar
labels are merged, so that their subtrees pool their labels. A template's *purity* is its fraction
of blocked labels, smoothed towards its parent's; templates at or above a threshold are blocked.
The parent's weight is capped at the template's own label count, so unlabelled ones are allowed.

Every step aggregates or joins pre-aggregated counts, so skew towards one host is not a bottleneck.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.operators.joins import lookup_join
from batchlens.sources.scratch import Snapshot, materialize

_AUTHORITY_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_PATH_VARIABLE_PATTERN = (
    "(?=[a-fA-F-]{0,36}[0-9])[0-9a-fA-F][0-9a-fA-F-]{14,}[0-9a-fA-F]|[0-9]+"
)
_COUNT_COLUMNS = ("urls", "labelled", "blocked")


@dataclass(frozen=True)
class UrlRule:
    """Allow or block the paths that start with ``path``, on ``host`` and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict}")

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TreeSettings:
    """Settings for building and scoring path templates."""

    # Segments with fewer URLs than this become wildcards.
    least_urls: int = 5
    # Siblings are binned into bands by block rate and merged within each band, except for outliers
    # more than this many standard errors from the band's pooled rate.
    bands: int = 5
    standard_errors: float = 2.0
    # Maximum weight of the parent's purity, in labels, and the purity threshold for blocking.
    smoothing: float = 4.0
    reject_purity: float = 0.8
    # Segments beyond this depth are treated as a single final segment.
    depth: int = 6


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    label: Column | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, template, purity)`` per ``(page_id, url)``.

    The longest matching rule sets the verdict, and block rules win ties. If no rule matches, the
    URL's template sets it. The tree is trained on ``label``: true for known bad pages, false for
    known good ones, and null otherwise. A null label falls back to the matching rule's verdict.

    The host follows the first ``://``, with A-Z lowercased. A URL that is null or lacks ``://``
    has an empty host and path. Unlabelled templates are allowed. Duplicate rows are each counted
    and classified, other columns are ignored, and empty input returns no rows.
    """
    url_parts = [
        F.coalesce(F.regexp_extract("url", _AUTHORITY_PATH_PATTERN, i), F.lit(""))
        for i in (1, 2)
    ]
    parsed = pages.select(
        "page_id",
        F.translate(url_parts[0], string.ascii_uppercase, string.ascii_lowercase).alias(
            "host"
        ),
        url_parts[1].alias("path"),
        (F.lit(None) if label is None else label).cast("boolean").alias("label"),
    )
    masked_path = F.regexp_replace("path", _PATH_VARIABLE_PATTERN, "*")
    path_shape = F.btrim(F.regexp_replace(masked_path, "/+", "/"), F.lit("/"))
    urls = materialize(
        parsed.withColumns({"fit": _match_rule(rules), "shape": path_shape})
    ).frame

    is_blocked = F.coalesce("label", F.col("fit.verdict") == "block")
    shape_counts = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count(is_blocked).alias("labelled"),
        F.count_if(is_blocked).alias("blocked"),
    )
    scored = lookup_join(
        urls,
        _build_template_tree(shape_counts, settings),
        ["host", "shape"],
        load="urls",
    )
    template_verdict = F.when(
        F.col("purity") >= settings.reject_purity, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fit.verdict", template_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the highest-priority ``(rule, verdict)`` matching ``host`` and ``path``, or null."""
    dotted_host = F.concat(F.lit("."), "host")
    cases = (
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    )
    return F.coalesce(*cases, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _build_template_tree(shape_counts: DataFrame, settings: TreeSettings) -> Snapshot:
    """Map each path shape to its leaf template, as ``(host, shape, urls, template, purity)``."""
    segments = F.array_remove(F.split("shape", "/", settings.depth + 1), "")
    paths = materialize(
        shape_counts.withColumn("segments", segments), depth=F.max(F.size("segments"))
    )
    # Start each host at zero purity, so that only its own labels can get it blocked.
    root_prior = F.expr("struct(0D AS purity, 0L AS labelled)")
    assigned = _score_templates(
        paths.frame.withColumns({"template": F.col("host"), "node": root_prior}),
        settings,
    )
    for depth in range(paths.metrics["depth"] or 0):
        level = materialize(
            assigned.withColumn("segment", F.get("segments", depth))
        ).frame
        children = _build_child_nodes(level.where("segment IS NOT NULL"), settings)
        assigned = lookup_join(
            level, children, ["template", "segment"], "left", load="load"
        )
        assigned = assigned.withColumns(
            {name: F.coalesce(f"child_{name}", name) for name in ("template", "node")}
        ).drop("child_template", "child_node", "load")
    # Score paths that end at a template separately from those that continue below it.
    leaves = _score_templates(materialize(assigned).frame, settings)
    return materialize(
        leaves.select("host", "shape", "urls", "template", "node.purity")
    )


def _score_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Replace each path's ``node`` with child statistics aggregated over its ``template``."""
    branches = paths.groupBy("template", "node").agg(*_sum_counts())
    nodes = branches.select(
        "template",
        F.col("urls").alias("load"),
        _child_node_stats(settings).alias("node"),
    )
    return lookup_join(
        paths.drop("node"), materialize(nodes), ["template"], load="load"
    ).drop("load")


def _build_child_nodes(paths: DataFrame, settings: TreeSettings) -> Snapshot:
    """Compute ``child_template`` and ``child_node`` for each ``template`` and next ``segment``."""
    block_rate = F.try_divide("blocked", "labelled")
    is_wildcard = (F.col("urls") < settings.least_urls) | (F.col("segment") == "*")
    band = F.when(~is_wildcard, F.floor(block_rate * (settings.bands - 1) + 0.5))
    branches = paths.groupBy("template", "node", "segment").agg(*_sum_counts())
    branches = materialize(branches.withColumn("band", band)).frame

    band_stats = (
        branches.where("band IS NOT NULL")
        .groupBy("template", "band")
        .agg(
            F.count("*").alias("siblings"),
            F.expr("sum(blocked) / sum(labelled) AS pooled"),
            F.expr("concat('{', min(segment), '..', max(segment), '}') AS merged"),
        )
    )
    with_band_stats = lookup_join(
        branches,
        materialize(band_stats.where("siblings > 1")),
        ["template", "band"],
        "left",
        "siblings",
    )
    standard_error = F.expr("sqrt(pooled * (1 - pooled) / greatest(labelled, 1))")
    is_mergeable = (
        F.abs(block_rate - F.col("pooled")) <= settings.standard_errors * standard_error
    )
    child_segment = (
        F.when(is_wildcard, "*")
        .when(is_mergeable, F.col("merged"))
        .otherwise(F.col("segment"))
    )
    children = with_band_stats.withColumn(
        "child_template", F.concat_ws("/", "template", child_segment)
    )

    child_counts = children.groupBy("child_template", "node").agg(*_sum_counts())
    child_stats = child_counts.select(
        "child_template",
        F.col("urls").alias("load"),
        _child_node_stats(settings).alias("child_node"),
    )
    edges = children.select("template", "segment", "child_template", "urls")
    joined = lookup_join(
        edges, materialize(child_stats), ["child_template"], load="load"
    )
    return materialize(joined.drop("load").withColumnRenamed("urls", "load"))


def _sum_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in _COUNT_COLUMNS]


def _child_node_stats(settings: TreeSettings) -> Column:
    """Return ``(purity, labelled)`` for a child of ``node``, without double-counting labels."""
    prior_weight = settings.smoothing
    labelled = F.col("labelled")
    parent_purity = F.col("node.purity")
    pseudo_count = F.least(labelled, F.lit(prior_weight)) * parent_purity
    smoothed = F.coalesce(
        F.try_divide(F.col("blocked") + pseudo_count, labelled + prior_weight),
        F.lit(0.0),
    )
    purity = F.when(labelled == F.col("node.labelled"), parent_purity).otherwise(
        smoothed
    )
    return F.struct(purity.alias("purity"), labelled)
