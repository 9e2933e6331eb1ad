"""From raw documents to token ids in training order.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the previous stage's full output. Both classifiers are trained on that directory's labelled
documents. Every stage processes texts without truncation and returns no rows for empty input. All
stages except the last pass extra columns through unchanged, regardless of their names.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from batchlens.llm import queries
from batchlens.llm.mixing import number_stored_rows
from batchlens.llm.tables import load_table
from batchlens.llm.text_dedup import drop_near_duplicates
from batchlens.session import build_session
from batchlens.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality classifier.

    Null text is treated as empty, and duplicate rows are either all kept or all dropped.
    """
    model, features = queries.quality_model(spark, sf_dir)
    return model.keep(docs, features)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the toxicity classifier.

    Null text is treated as empty, and duplicate rows are either all kept or all dropped.
    """
    return queries.toxicity_model(spark, sf_dir).keep(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null text never counts as a duplicate, and blank text matches only identical text. Rows with a
    null id are dropped, and at most one row is kept per id.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the training mix and return them in training order.

    Null and blank texts are dropped, a null source is treated as its own source, and duplicate
    rows are sampled together.
    """
    return queries.training_mix(docs).arrange(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a training position and a segmentation, sampled separately for each repeat.

    Null text yields null pieces and empty text yields none. Only ``doc_id`` is passed through.
    """
    return queries.encode_documents(
        number_stored_rows(docs, "position"), "position", "doc_id"
    )


STAGES = [
    ("quality", drop_low_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_duplicates),
    ("mix", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each result as Parquet for the next stage."""
    docs = load_table(spark, sf_dir, "documents")
    previous_snapshot = None
    for _, stage in STAGES:
        snapshot = materialize(stage(spark, docs, sf_dir))
        if previous_snapshot is not None:
            previous_snapshot.discard()
        docs, previous_snapshot = snapshot.frame, snapshot
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session("corpus"), arguments.data_folder).write.parquet(
        arguments.output_folder
    )
