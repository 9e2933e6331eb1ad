"""Test the corpus queries and pipeline on sample data, edge cases and empty tables."""

from __future__ import annotations

import math
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from batchlens.llm import queries, queries_sql
from batchlens.llm.piece_sampling import decode
from batchlens.llm.pieces import PieceModel
from batchlens.llm.tables import SCHEMAS, load_table
from batchlens.sources.scratch import materialize
from batchlens.sources.tables import table_path
from tests.helpers import assert_same_rows, frame, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_vectors_at_cosine,
    prose,
    with_clashing_columns,
)


def read(data_dir, name):
    return pq.read_table(table_path(data_dir, name))


def write_data_dir(folder: Path, **tables: pa.Table) -> str:
    for name, table in tables.items():
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def run_sql(data_dir, sql, *tables):
    with duckdb.connect() as conn:
        for table in tables:
            conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        return conn.sql(sql).to_arrow_table()


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.mark.parametrize(
    "name",
    [
        "nearest_vectors",
        "text_duplicates",
        "vector_duplicates",
        "language_model_scores",
    ],
)
def test_matches_sql(spark, sample_dir, name):
    expected = run_sql(sample_dir, getattr(queries_sql, name.upper()), *SCHEMAS)
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_vector_duplicates_match_sql_with_injected_near_duplicates(
    spark, sample_dir, tmp_path
):
    sample = np.array(read(sample_dir, "embeddings")["embedding"].to_pylist())
    perturbed = [
        make_vectors_at_cosine(sample[:60], cosine, i)
        for i, cosine in enumerate((0.88, 0.98, 0.99))
    ]
    vectors = list(np.vstack([sample, *perturbed, sample[:5]]).astype(np.float32))
    embeddings = pa.table({"vec_id": range(len(vectors)), "embedding": vectors})
    data_dir = write_data_dir(tmp_path, embeddings=embeddings)
    expected = run_sql(data_dir, queries_sql.VECTOR_DUPLICATES, "embeddings")
    assert sum(expected["n_links"].to_pylist()) > 360
    assert_same_rows(queries.vector_duplicates(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, query, label
):
    labels = read(sample_dir, "labels").to_pandas()
    flipped = labels.copy()
    flipped.loc[labels["doc_id"].map(is_held_out), label] ^= 1
    documents = read(sample_dir, "documents")
    data_dir = write_data_dir(tmp_path, documents=documents, labels=pa.table(flipped))
    scored = query(spark, data_dir).toPandas()
    assert len(scored) == len(documents) and scored["score"].between(0, 1).all()
    assert scored["held_out"].equals(scored["doc_id"].map(is_held_out))
    held_out = scored[scored["held_out"]].merge(labels)
    recall_by_label = (
        (held_out["predicted"] == held_out[label]).groupby(held_out[label]).mean()
    )
    assert recall_by_label.min() >= 0.8 and recall_by_label.mean() >= 0.9


ROW_PRESERVING_QUERIES = [
    "document_token_counts",
    "language_model_scores",
    "personal_data",
    "quality_scores",
    "sampled_pieces",
    "source_mix",
    "toxicity_scores",
    "url_verdicts",
]
ROW_PER_ID_QUERIES = ["text_duplicates", "vector_duplicates"]


def run_all_queries(spark, folder):
    names = [*ROW_PRESERVING_QUERIES, *ROW_PER_ID_QUERIES, "nearest_vectors"]
    return {name: getattr(queries, name)(spark, folder).toArrow() for name in names}


def test_queries_handle_nulls_and_duplicate_rows(spark, tmp_path):
    ids = [None, *range(len(EDGE_CASE_TEXTS) + 1)]
    vectors = [
        [1.0],
        [1.0, 0.0],
        None,
        [],
        [None],
        [math.nan],
        [0.0],
        [2.0, 0.1],
        [-1.0],
        [0.0],
    ]
    edge_cases = {
        "documents": [
            (i, t, None, t, None) for i, t in zip(ids, ["a b", *EDGE_CASE_TEXTS, "c"])
        ],
        "embeddings": list(zip(ids, vectors)),
        "labels": [(None, 1, 1), (3, 1, 0), (4, None, None), (6, 0, 1), (99, 0, 1)],
        "pages": list(zip(ids, ["http://a.com/de/", *EDGE_CASE_TEXTS, "://"])),
    }
    tables = {
        name: frame(spark, SCHEMAS[name], 2 * data).toArrow()
        for name, data in edge_cases.items()
    }
    results = run_all_queries(spark, write_data_dir(tmp_path, **tables))
    assert {len(results[name]) for name in ROW_PRESERVING_QUERIES} == {2 * len(ids)}
    assert {len(results[name]) for name in ROW_PER_ID_QUERIES} == {len(ids) - 1}
    assert [row[2] for row in rows(results["nearest_vectors"])] == [6, 2, 5, 8, 7]
    for name in ("quality_scores", "toxicity_scores"):
        assert len(results[name].drop_columns("doc_id").drop_null()) == 2 * len(ids)


def test_queries_return_no_rows_for_empty_tables(spark, sample_dir, tmp_path):
    data_dir = write_data_dir(
        tmp_path, **{name: read(sample_dir, name)[:0] for name in SCHEMAS}
    )
    assert not any(map(len, run_all_queries(spark, data_dir).values()))


def test_source_mix_computes_targets_and_meets_them_within_tolerance(
    spark, data_root, tmp_path
):
    docs = read(str(data_root / "sf0.001"), "documents").to_pandas()
    docs.loc[docs["source"] == docs["source"].min(), "source"] = None
    sizes = docs["text"].map(lambda text: len(text.encode().split()))
    source_sizes = sizes.groupby(docs["source"], dropna=False).sum()
    weights = pd.Series(
        [(3, 1, 2)[i % 3] for i in range(len(source_sizes))], source_sizes.index
    )
    targets = weights * 1.5 * source_sizes.sum() / weights.sum()
    while (excess := (targets - 2 * source_sizes).clip(lower=0).sum()) > 1e-9:
        uncapped_weights = weights.where(targets < 2 * source_sizes, 0)
        targets = (
            targets.clip(upper=2 * source_sizes)
            + excess * uncapped_weights / uncapped_weights.sum()
        )

    mix = queries.source_mix(
        spark, write_data_dir(tmp_path, documents=pa.table(docs))
    ).toPandas()
    assert dict(zip(mix["doc_id"], mix["size"])) == dict(zip(docs["doc_id"], sizes))
    by_source = mix.groupby("source", dropna=False)
    assert list(by_source["target"].max()) == pytest.approx(list(targets))
    assert list(by_source["taken"].sum()) == pytest.approx(list(targets), rel=0.02)
    assert (mix["taken"] <= 2 * mix["size"]).all()


def test_sampled_pieces_round_trip_and_exceed_viterbi_token_count(spark, sample_dir):
    sampled = queries.sampled_pieces(spark, sample_dir)
    decoded = decode(sampled, PieceModel.load()).select("doc_id", "text")
    assert rows(decoded) == rows(
        read(sample_dir, "documents").select(["doc_id", "text"])
    )
    joined = sampled.join(queries.document_token_counts(spark, sample_dir), "doc_id")
    assert 1 < joined.selectExpr("sum(n_pieces) / sum(n_tokens)").first()[0] < 2


def test_url_verdicts_use_longest_matching_rule(spark, sample_dir):
    verdicts = {"org/": "allow", "com/fr/": "allow", "com/de/": "block"}
    verdicts |= {"example.org/es/": "block", "example.org/en/1": "block"}
    actual = rows(queries.url_verdicts(spark, sample_dir))
    for _, host, path, rule, verdict, *_ in actual:
        matching_rules = [name for name in verdicts if f".{name}" in f".{host}{path}"]
        assert rule == max(matching_rules, key=len, default=None)
        assert verdict == verdicts.get(rule, verdict)
    assert len(actual) == len(read(sample_dir, "pages"))


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    edge_cases = [
        (-1 - i, text, None, None, None)
        for i, text in enumerate([*EDGE_CASE_TEXTS, prose(0, 10**5)])
    ]
    edge_case_df = frame(
        spark,
        SCHEMAS["documents"],
        [*edge_cases, *edge_cases, (None, prose(1), "en", "src0", 0)],
    )
    docs = with_clashing_columns(
        load_table(spark, sample_dir, "documents").union(edge_case_df)
    )
    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage_input, docs = docs, materialize(stage(spark, docs, sample_dir)).frame
        ids_by_stage[name] = pd.Series(
            [doc_id for (doc_id,) in rows(docs.select("doc_id").dropna())]
        )

    labels = read(sample_dir, "labels").to_pandas()
    is_clean = (labels["quality"] == 1) & (labels["toxic"] == 0)
    is_retained = labels["doc_id"].isin(ids_by_stage["toxicity"])
    assert is_retained[is_clean].mean() > 0.97 and is_retained[~is_clean].mean() < 0.05
    high_quality, non_toxic, deduplicated, mixed, encoded = map(
        set, ids_by_stage.values()
    )
    assert high_quality > non_toxic > deduplicated > mixed == encoded
    assert (
        ids_by_stage["near_duplicates"].is_unique
        and ids_by_stage["mix"].value_counts().max() == 2
    )

    in_file_order = pa.concat_tables(
        map(pq.read_table, sorted(stage_input.inputFiles()))
    )
    decoded = decode(docs, PieceModel.load()).select("position", "text")
    assert rows(decoded) == list(enumerate(in_file_order["text"].to_pylist()))


def test_encode_stage_accepts_unmaterialized_input(spark, sample_dir):
    docs = frame(spark, SCHEMAS["documents"], [(1, None, None, None, None)])
    assert rows(corpus_pipeline.encode(spark, docs, sample_dir)) == [
        (0, 1, None, 0, True)
    ]


def test_pipeline_returns_no_rows_for_empty_tables(spark, sample_dir, tmp_path):
    data_dir = write_data_dir(
        tmp_path, **{name: read(sample_dir, name)[:0] for name in SCHEMAS}
    )
    assert rows(corpus_pipeline.run(spark, data_dir)) == []
