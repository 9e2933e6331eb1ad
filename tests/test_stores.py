"""Test stores and streams with out-of-order batches, duplicate batches and interrupted runs."""

from __future__ import annotations

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from batchlens.incremental import mail, ratings, text, tower, web
from batchlens.incremental.store import (
    backfill,
    assign_batches_by_hash,
    assign_batches_by_arrival,
    assign_batches_by_order,
)
from batchlens.plans import mail_sql, ratings_sql, text_sql, tower_sql, web_sql
from batchlens.session import setting
from batchlens.sources import batch_table
from batchlens.sources.batch_table import BatchTable
from batchlens.sources.filesystem import Location
from batchlens.sources.key_filter import build_key_filter
from batchlens.sources.scratch import materialize
from batchlens.sources.tables import SCHEMAS, load_table
from batchlens.streaming.first_seen import append_new_lines
from batchlens.streaming.replay import replay
from batchlens.streaming.runner import ONCE, keep_current, read_line_stream
from tests.helpers import (
    assert_same_rows,
    frame,
    make_lines_df,
    rows,
    run_sql,
    write_files,
)
from tests.odd_tables import EDGE_CASE_ROWS, archive_page, log_line, pos_line

PAGES = [page for (page,) in EDGE_CASE_ROWS["tracked_pages"]]

STORES = [
    (mail.ArchivedMessages, {}, "mail_pages", None),
    (mail.ThreadReplies, {}, "mail_lines", mail_sql.THREAD_REPLIES),
    (ratings.CooccurrenceCounts, {}, "ratings", ratings_sql.ITEM_COOCCURRENCE),
    (ratings.LatestRatings, {}, "ratings", ratings_sql.LATEST_RATINGS_UPSERT),
    (text.WordCounts, {}, "text_lines", text_sql.WORD_COUNT),
    (tower.DailyDwell, {}, "tower_lines", tower_sql.DWELL_DAILY_REFRESH),
    (tower.LastPositions, {}, "tower_lines", tower_sql.STREAM_LAST_POSITION),
    (tower.PingArchive, {}, "tower_lines", None),
    (web.DailyPageViews, {}, "access_log", web_sql.DAILY_PAGE_VIEWS_MERGE),
    (
        web.HourlyPageKpis,
        {"pages": PAGES},
        "access_log",
        web_sql.STREAM_HOURLY_PAGE_KPIS,
    ),
    (web.WebSessions, {}, "access_log", web_sql.STREAM_WEB_SESSIONS),
]

NOON = datetime(2015, 1, 1, 12)

# One synthetic row per table. The page view is much older than all other views.
ONE_ROW = {
    "access_log": ("log", NOON, log_line("192.0.2.77", "01/Jan/2001:00:00:00")),
    "mail_lines": ("list", NOON, "ann$$Re: x$$1000"),
    "mail_pages": (-1, archive_page(("ann", "x", "Mon, 01 Dec, 03:28"))),
    "ratings": (-1, 1, 5.0, 0),
    "text_lines": ("book", "a b"),
    "tower_lines": ("pos", NOON, pos_line("u", "A", "2015-01-01 08:00:00")),
}


def count_stored_rows(directory: Path) -> int:
    return sum(pq.read_metadata(file).num_rows for file in directory.rglob("*.parquet"))


def fail_before_commit(patch: pytest.MonkeyPatch, table: BatchTable) -> None:
    """Inject a failure after a batch's files are written but before the table commits them."""

    def fail_publish(name, content):
        raise OSError("the run was stopped")

    patch.setattr(table._commits, "publish_json", fail_publish)


@pytest.mark.parametrize(
    ("kind", "options", "table", "sql"),
    STORES,
    ids=[kind.__name__ for kind, *_ in STORES],
)
def test_store_recovers_from_failure_and_ignores_duplicate_batches(
    spark, odd_dir, tmp_path, monkeypatch, kind, options, table, sql
):
    history_df = load_table(spark, odd_dir, table)
    first_df, second_df = (
        history_df.where(assign_batches_by_hash(history_df, 2) == n) for n in (1, 0)
    )
    store = kind(spark, str(tmp_path / "store"), **options)
    store.load("first", first_df)
    rows_before = rows(store.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_before_commit(patch, store.result)
        store.load("second", second_df)
    assert rows(store.read()) == rows_before

    restarted_store = kind(spark, store.path, **options)
    for batch_id, batch_df in (
        ("second", second_df),
        ("first", first_df),
        ("second", second_df),
    ):
        restarted_store.load(batch_id, batch_df)
    if sql:
        assert_same_rows(restarted_store.read(), run_sql(odd_dir, sql))
    else:
        full_load_store = kind(spark, str(tmp_path / "at-once"), **options)
        full_load_store.load("all", history_df)
        assert rows(restarted_store.read()) == rows(full_load_store.read())


@pytest.mark.parametrize(
    ("kind", "table"),
    [
        (kind, table)
        for kind, _, table, _ in STORES
        if kind not in (tower.DailyDwell, web.DailyPageViews, web.HourlyPageKpis)
    ],
)
def test_single_row_batch_writes_only_changed_rows(
    spark, sample_dir, tmp_path, kind, table
):
    store = kind(spark, str(tmp_path))
    store.load("history", load_table(spark, sample_dir, table))
    count_before = count_stored_rows(tmp_path)
    store.load("one", frame(spark, SCHEMAS[table], [ONE_ROW[table]]))
    assert count_before > 100 and 1 <= count_stored_rows(tmp_path) - count_before <= 2


def count_scanned_rows(df, directory: Path) -> int:
    """Execute the DataFrame's plan and count the rows read by Parquet scans under a directory."""
    with setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    leaves = (plan.collectLeaves().apply(i) for i in range(plan.collectLeaves().size()))
    scans = (leaf for leaf in leaves if leaf.nodeName().startswith("Scan parquet"))
    matching_scans = (
        scan for scan in scans if str(directory) in scan.relation().inputFiles()[0]
    )
    return sum(scan.longMetric("numOutputRows").value() for scan in matching_scans)


# Per-store factories that build a synthetic row for the n-th key.
ROW_FACTORIES = {
    mail.ArchivedMessages: lambda n: (
        n,
        archive_page((f"s{n}", "x", "Mon, 01 Dec, 03:28")),
    ),
    mail.ThreadReplies: lambda n: ("list", NOON, f"ann$$topic {n}$$1000"),
    ratings.CooccurrenceCounts: lambda n: (n // 2, n, 5.0, 0),
    web.WebSessions: lambda n: ("log", NOON, log_line(f"client{n}")),
}


@pytest.mark.parametrize(
    ("kind", "table"), [s[::2] for s in STORES if s[0] in ROW_FACTORIES]
)
def test_single_row_batch_reads_few_parquet_pages(
    spark, tmp_path, monkeypatch, kind, table
):
    monkeypatch.setattr(batch_table, "PAGE_ROWS", 100)
    store = kind(spark, str(tmp_path))
    history_rows = [ROW_FACTORIES[kind](n) for n in range(20_000) if n != 7_777]
    store.load("history", frame(spark, SCHEMAS[table], history_rows))
    scanned_row_counts = []
    write_parquet = DataFrameWriter.parquet

    def write_parquet_spy(writer, path):
        scanned_row_counts.append(count_scanned_rows(writer._df, tmp_path))
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_parquet_spy)
    store.load("one", frame(spark, SCHEMAS[table], [ROW_FACTORIES[kind](7_777)]))
    assert 50 < sum(scanned_row_counts) < 0.05 * len(history_rows)


def test_key_filter_keeps_long_and_invalid_utf8_keys(spark):
    keys = ["'a'", "'b'", "repeat('é', 200)", "string(X'61ff')"]
    df = materialize(
        spark.range(1).selectExpr(f"posexplode(array({', '.join(keys)}))")
    ).frame
    for predicate, expected_positions in (
        ("pos IN (0, 2)", [0, 2]),
        ("pos = 3", [0, 1, 2, 3]),
    ):
        filtered_df = df.where(build_key_filter(df.where(predicate), "col")).select(
            "pos"
        )
        assert rows(filtered_df) == [(pos,) for pos in expected_positions]


def test_compacts_small_batches_without_rewriting_large_batch(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "MOST_FOLDERS", 3)
    store = text.WordCounts(spark, str(tmp_path), buckets=1)
    store.load("large", make_lines_df(spark, " ".join(map(str, range(5000)))))
    for batch_number in range(5):
        store.load(str(batch_number), make_lines_df(spark, "7"))
    assert rows(store.read().where("n > 1")) == [("7", 6)]
    assert len({Path(file).parent for file in store.read().inputFiles()}) <= 3
    assert count_stored_rows(tmp_path) < 5010


def test_load_does_not_list_earlier_batches(spark, tmp_path, monkeypatch):
    listings, list_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda self: listings.append(list_names(self)) or listings[-1],
    )
    for batch_id in "abcda":
        text.WordCounts(spark, str(tmp_path)).load(batch_id, make_lines_df(spark, "w"))
    assert (
        max(sum(name.endswith(".json") for name in listing) for listing in listings)
        == 1
    )
    assert rows(BatchTable.open(spark, f"{tmp_path}/counts").read()) == [("w", 4)]


def test_failed_batch_can_be_retried_after_another_batch_commits(
    spark, tmp_path, monkeypatch
):
    store = text.WordCounts(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        fail_before_commit(patch, store.result)
        store.load("a", make_lines_df(spark, "a"))
    for batch_id in "ba":
        store.load(batch_id, make_lines_df(spark, batch_id))
    assert rows(store.read()) == [("a", 1), ("b", 1)]


def test_identical_arrival_times_still_produce_three_batches(spark):
    lines_df = frame(
        spark, SCHEMAS["mail_lines"], [("list", NOON, str(n)) for n in range(30)]
    )
    assert rows(lines_df.select(assign_batches_by_arrival(lines_df)).distinct()) == [
        (0,),
        (1,),
        (2,),
    ]


def test_hourly_kpis_reject_changed_tracked_pages_but_allow_reordering(spark, tmp_path):
    lines_df = make_lines_df(spark, log_line())
    web.HourlyPageKpis(spark, str(tmp_path), ["/about", "/faq"]).load("a", lines_df)
    reordered_pages_df = frame(spark, "page_path string", [("/faq",), ("/about",)])
    web.HourlyPageKpis(spark, str(tmp_path), reordered_pages_df).load("b", lines_df)
    with pytest.raises(ValueError, match="1 tracked pages"):
        web.HourlyPageKpis(spark, str(tmp_path), ["/about"]).load("c", lines_df)


def test_stream_deduplication_uses_rocksdb_state_store(spark, tmp_path):
    stream_df = read_line_stream(spark, write_files(tmp_path / "inbox", one=["a"]))
    query = append_new_lines(stream_df, str(tmp_path / "out"), ONCE)
    query.awaitTermination()
    assert (
        "rocksdbSstFileSize" in query.lastProgress["stateOperators"][0]["customMetrics"]
    )


def test_stream_resumes_after_failure_without_double_counting(
    spark, tmp_path, monkeypatch
):
    input_dir = write_files(
        tmp_path / "inbox", one=["bob$$Re: x$$2000", "bob$$Re: x$$3000"]
    )
    store = mail.ThreadReplies(spark, str(tmp_path / "store"))
    keep_current(store, read_line_stream(spark, input_dir), ONCE).awaitTermination()
    assert rows(store.read()) == [("x", "bob", 0)]

    write_files(tmp_path / "inbox", two=["ann$$x$$1000", "cy$$Re: x$$4000"])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        fail_before_commit(patch, store.result)
        keep_current(store, read_line_stream(spark, input_dir), ONCE).awaitTermination()
    keep_current(store, read_line_stream(spark, input_dir), ONCE).awaitTermination()
    assert rows(store.read()) == [("x", "ann", 3)]


def test_replay_delivers_ordered_batches_one_at_a_time(spark):
    history_df = frame(spark, "n bigint", [(None,), *[(1,)] * 50, (2,), (3,)])
    batches = []

    def start_query(stream_df):
        return stream_df.writeStream.foreachBatch(
            lambda df, _: batches.append(rows(df.distinct()))
        ).start()

    replay(
        history_df, assign_batches_by_order(history_df, history_df["n"]), start_query
    )
    assert batches == [[(None,), (1,)], [(2,)], [(3,)]]


def test_late_view_merges_sessions_and_empties_earlier_partition(spark, tmp_path):
    store = web.WebSessions(spark, str(tmp_path))
    old = "01/Jan/2015:12:00:00"
    before = "02/Jan/2015:23:40:00"
    after = "03/Jan/2015:00:40:00"
    store.load(
        "a",
        make_lines_df(spark, *(log_line(time=time) for time in (old, before, after))),
    )
    assert store.read().count() == 3
    store.load("b", make_lines_df(spark, log_line(time="03/Jan/2015:00:10:00")))
    assert rows(store.read().select("pv")) == [(1,), (3,)]
    assert store.result.changed_by("b") == ["2015-01-02", "2015-01-03"]
    assert [store.result.read([date(2015, 1, day)]).count() for day in (1, 2, 3)] == [
        1,
        0,
        1,
    ]


def test_late_ping_updates_dwell_times_and_rewrites_only_its_partition(spark, tmp_path):
    def make_pings_df(*visits):
        return make_lines_df(
            spark, *(pos_line("u", *visit) for visit in visits), file_name="pos"
        )

    store = tower.DailyDwell(spark, str(tmp_path))
    store.load(
        "a", make_pings_df(("A", "2015-01-01 08:00:00"), ("A", "2015-01-02 08:30:00"))
    )
    store.load("b", make_pings_df(("B", "2015-01-01 08:45:00")))
    assert store.result.changed_by("b") == ["2015-01-01"]
    assert rows(
        store.result.read([date(2015, 1, 1)]).select("position", "minutes")
    ) == [
        ("A", 45.0),
        ("B", 15.0),
    ]
    assert store.read().count() == 3


@pytest.mark.parametrize(
    ("kind", "options", "table", "sql"),
    [
        s
        for s in STORES
        if s[0] in (tower.DailyDwell, web.DailyPageViews, web.HourlyPageKpis)
    ],
    ids=["dwell", "page views", "hourly"],
)
@pytest.mark.usefixtures("everything_is_large")
def test_small_batches_recompute_only_affected_keys(
    spark, odd_dir, tmp_path, monkeypatch, kind, options, table, sql
):
    monkeypatch.setattr("batchlens.incremental.store.SMALL_BATCH_SHARE", 0.99)
    history_df = load_table(spark, odd_dir, table)
    store = kind(spark, str(tmp_path), **options)
    assert_same_rows(
        backfill(store, history_df, assign_batches_by_hash(history_df, 2), 2),
        run_sql(odd_dir, sql),
    )


def test_stream_ingests_file_with_old_modification_time(spark, tmp_path):
    store = text.WordCounts(spark, str(tmp_path / "store"))
    input_dir = write_files(tmp_path / "inbox", recent=["a"])
    keep_current(store, read_line_stream(spark, input_dir), ONCE).awaitTermination()
    write_files(tmp_path / "inbox", old=["a"])
    os.utime(f"{input_dir}/old", (1e9, 1e9))
    keep_current(store, read_line_stream(spark, input_dir), ONCE).awaitTermination()
    assert rows(store.read()) == [("a", 2)]


def test_store_rejects_batch_with_mismatched_config(spark, tmp_path):
    pings_df = make_lines_df(
        spark, pos_line("u", "A", "2015-01-01 08:00:00"), file_name="pos"
    )
    tower.DailyDwell(spark, str(tmp_path)).load("a", pings_df)
    with pytest.raises(ValueError, match="slots 00-6, 6-12"):
        tower.DailyDwell(spark, str(tmp_path), cuts=(6, 12)).load("b", pings_df)
    assert BatchTable.open(spark, f"{tmp_path}/pings").batches() == ["a"]


def test_ping_archive_quarantines_invalid_lines(spark, odd_dir, tmp_path):
    store = tower.PingArchive(spark, str(tmp_path))
    store.load("all", load_table(spark, odd_dir, "tower_lines"))
    invalid_lines_sql = f"""
        SELECT file_name, line FROM ({tower_sql.PARSED_LINES}) WHERE NOT is_complete OR ts IS NULL
    """
    assert_same_rows(
        store.quarantine.read().select("file_name", "line"),
        run_sql(odd_dir, invalid_lines_sql),
    )


def test_archive_deduplicates_pages_across_batch_ids(spark, odd_dir, tmp_path):
    store = mail.ArchivedMessages(spark, str(tmp_path))
    for batch_id in ("a", "b"):
        store.load(batch_id, load_table(spark, odd_dir, "mail_pages"))
    assert rows(store.read().drop("sent_at")) == [
        ("Ann", "Re: Q & A", 2**63 - 1, 2**63 - 1, 1),
        ("ann", "Q & A", -4, 1, 2),
    ]


def test_batch_table_keeps_untouched_partitions_and_lists_replaced_ones(
    spark, tmp_path
):
    schema = "shelf int, item string"
    table = BatchTable(spark, str(tmp_path), schema, "shelf")
    assert rows(table.read()) == []
    table.append("a", frame(spark, schema, [(1, "old"), (2, "kept")]))
    table.replace("b", frame(spark, schema, [(1, "new")]), [1])
    table.append_new(
        "c", frame(spark, schema, [(2, "kept"), (2, "added"), (2, "added")])
    )

    reopened = BatchTable.open(spark, str(tmp_path))
    assert reopened.batches() == ["a", "b", "c"]
    assert rows(reopened.read()) == [(1, "new"), (2, "added"), (2, "kept")]
    assert rows(reopened.read_before("b")) == [(1, "old"), (2, "kept")]
    assert rows(reopened.read_written_by("c")) == [(2, "added")]
    (unused_dir,) = reopened.unused_folders()
    assert rows(spark.read.parquet(unused_dir)) == [(1, "old")]
    assert Location(spark, str(tmp_path)).contains(Location(spark, unused_dir))


def test_hash_partitioned_table_keeps_initial_bucket_count(spark, tmp_path):
    for num_buckets in (2, 3):
        store = text.WordCounts(spark, str(tmp_path), num_buckets)
        store.load(str(num_buckets), make_lines_df(spark, "a b c d e"))
    assert store.result.partitions() == ["0", "1"]
    assert rows(store.read()) == [(word, 2) for word in "abcde"]
    with pytest.raises(ValueError, match="the table is"):
        BatchTable(spark, f"{tmp_path}/counts", "word string, n bigint", "n").read()
