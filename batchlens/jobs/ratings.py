"""Recommender jobs for tab-separated "user item rating" files, run by stage or as one pipeline."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchlens.analytics import item_scores
from batchlens.analytics.recommender import Recommender
from batchlens.jobs.registry import RejectCounts, job
from batchlens.models.taste import LatentFactorModel
from batchlens.operators.quality import accepted, audit
from batchlens.records.ratings import get_max_ratings, validate_ratings, read_ratings
from batchlens.sources.filesystem import Location
from batchlens.sources.scratch import Snapshot, materialize, snapshot_stored_table
from batchlens.sources.sinks import REPLACE, write_delimited, write_table
from batchlens.sources.text import Paths, listed


@job
def user_vectors(
    spark: SparkSession, inputs: Paths, output: str, *, strict: bool = False
) -> RejectCounts:
    """Stage 1: write each user's ratings as one list."""
    ratings, reject_counts = _read_validated_ratings(spark, inputs, strict)
    write_table(item_scores.user_vectors(ratings), output, mode=REPLACE)
    return reject_counts


@job
def item_cooccurrence(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    from_vectors: bool = False,
    strict: bool = False,
) -> RejectCounts:
    """Stage 2: write the number of users who rated each pair of items."""
    if from_vectors:
        ratings = item_scores.vectors_to_ratings(spark.read.parquet(*listed(inputs)))
        reject_counts = {}
    else:
        ratings, reject_counts = _read_validated_ratings(spark, inputs, strict)
    write_table(item_scores.item_cooccurrence(ratings), output, mode=REPLACE)
    return reject_counts


@job
def item_ratings(
    spark: SparkSession, inputs: Paths, output: str, *, strict: bool = False
) -> RejectCounts:
    """Stage 3: write the valid ratings, sorted by item."""
    ratings, reject_counts = _read_validated_ratings(spark, inputs, strict)
    # Break ties by input position so that duplicates of one row can span several output files.
    sort_keys = ["item_id", "user_id", F.monotonically_increasing_id()]
    write_table(
        item_scores.item_ratings(ratings).orderBy(*sort_keys), output, mode=REPLACE
    )
    return reject_counts


@job
def partial_scores(spark: SparkSession, counts: str, ratings: str, output: str) -> None:
    """Stage 4: write the products of stored co-occurrence counts and item ratings."""
    max_ratings = materialize(get_max_ratings(spark.read.parquet(ratings)))
    cooccurrence = snapshot_stored_table(spark.read.parquet(counts))
    write_table(
        item_scores.partial_scores(cooccurrence, max_ratings), output, mode=REPLACE
    )


@job
def rank_unseen_items(
    spark: SparkSession,
    partials: str,
    ratings: str,
    output: str,
    *,
    top_n: int | None = None,
) -> None:
    """Stage 5: sum stored partial scores and rank the items each user has not rated.

    Writes tab-separated (user, "item:score") pairs, in rank order for each user.
    """
    scores = item_scores.total_scores(spark.read.parquet(partials))
    unseen = item_scores.exclude_seen(scores, spark.read.parquet(ratings))
    _write_recommendations(item_scores.rank_scores(unseen, top_n), output)


@job
def recommend_top_items(
    spark: SparkSession,
    inputs: Paths,
    output: str,
    *,
    top_n: int = 10,
    strict: bool = False,
    resume: bool = False,
) -> RejectCounts:
    """Run the full recommender pipeline, from rating files to each user's top unrated items.

    Writes ratings, cooccurrence and recommendations under OUTPUT. Recommendations are tab-separated
    (user, "item:score") pairs in rank order. A failed stage stops the run; a resumed run starts
    from that stage.
    """

    def read_stage_output(stage: str) -> Snapshot:
        return snapshot_stored_table(spark.read.parquet(f"{output}/{stage}"))

    def store_ratings(path: str) -> RejectCounts:
        ratings, reject_counts = _read_validated_ratings(spark, inputs, strict)
        write_table(get_max_ratings(ratings), path, mode=REPLACE)
        return reject_counts

    def store_cooccurrence(path: str) -> None:
        write_table(
            item_scores.count_cooccurrence(read_stage_output("ratings")),
            path,
            mode=REPLACE,
        )

    def store_recommendations(path: str) -> None:
        recommender = Recommender.from_stored(
            read_stage_output("ratings"), read_stage_output("cooccurrence")
        )
        _write_recommendations(recommender.ranked(top_n), path)

    stages = {
        "ratings": store_ratings,
        "cooccurrence": store_cooccurrence,
        "recommendations": store_recommendations,
    }
    settings = {"inputs": listed(inputs), "top_n": top_n, "strict": strict}
    return _run_stages(Location(spark, output), stages, settings, resume)["ratings"]


@job
def train_rating_model(
    spark: SparkSession, inputs: Paths, output: str, *, strict: bool = False
) -> RejectCounts:
    """Train a latent factor model on rating files and save it."""
    ratings, reject_counts = _read_validated_ratings(spark, inputs, strict)
    LatentFactorModel.fit(get_max_ratings(ratings)).save(output, REPLACE)
    return reject_counts


@job
def predict_ratings(
    spark: SparkSession, model: str, inputs: Paths, output: str
) -> None:
    """Write user, item and predicted rating for tab-separated "user item" lines."""
    pairs = read_ratings(spark, inputs).select("user_id", "item_id").dropna()
    write_delimited(
        LatentFactorModel.load(spark, model).predict(pairs), output, mode=REPLACE
    )


def _read_validated_ratings(
    spark: SparkSession, inputs: Paths, strict: bool
) -> tuple[DataFrame, RejectCounts]:
    validated = validate_ratings(read_ratings(spark, inputs))
    return accepted(validated), audit(validated, strict)


def _write_recommendations(ranked: DataFrame, output: str) -> None:
    lines = ranked.sortWithinPartitions("user_id", "rank").select(
        "user_id", F.concat_ws(":", "item_id", "score").alias("offer")
    )
    write_delimited(lines, output, mode=REPLACE)


def _run_stages(
    output_dir: Location,
    stages: dict[str, Callable[[str], RejectCounts | None]],
    settings: dict[str, object],
    resume: bool,
) -> dict[str, RejectCounts | None]:
    """Run each stage with an output subdirectory of the same name, checkpointing after each.

    A fresh run first writes an empty checkpoint, so it can never be resumed from stale output.
    Any previous final output is renamed so it cannot be mistaken for this run's after a failure.
    """
    checkpoint_dir = output_dir / "progress"
    checkpoint_files = checkpoint_dir.json_names()
    completed: dict[str, RejectCounts | None] = {}
    if resume and checkpoint_files:
        checkpoint = (checkpoint_dir / checkpoint_files[-1]).read_json()
        if checkpoint["settings"] != settings:
            raise ValueError(
                f"the run to be resumed had other settings: {checkpoint['settings']}"
            )
        completed = checkpoint["done"]

    def write_checkpoint() -> None:
        filename = f"{len(checkpoint_dir.json_names()):010d}.json"
        checkpoint_dir.publish_json(filename, {"settings": settings, "done": completed})

    write_checkpoint()
    *_, final_stage = stages
    if not completed and (output_dir / final_stage).exists():
        (output_dir / final_stage).move_to(
            output_dir / f"superseded-{final_stage}-{len(checkpoint_files)}"
        )
    for name, run_stage in stages.items():
        if name not in completed:
            completed[name] = run_stage((output_dir / name).uri)
            write_checkpoint()
    return completed
