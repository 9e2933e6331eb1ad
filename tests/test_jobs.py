"""End-to-end CLI tests for the file-based jobs. All input data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from batchlens import cli
from batchlens.analytics import item_scores
from batchlens.jobs import JOBS
from batchlens.operators import lists
from tests.helpers import read_text, rows, write_files
from tests.odd_tables import archive_page, log_line, net_line, pos_line

RATINGS = {
    1: {101: 5.0, 102: 3.0, 103: 2.5},
    2: {101: 2.0, 102: 2.5, 103: 5.0, 104: 2.0},
    3: {101: 2.0, 104: 4.0, 105: 4.5, 107: 5.0},
    4: {101: 5.0, 103: 3.0, 104: 4.5, 106: 4.0},
    5: {101: 4.0, 102: 3.0, 103: 2.0, 104: 4.0, 105: 3.5, 106: 4.0},
}
RATING_LINES = [
    f"{u}\t{i}\t{r}\textra" for u, items in RATINGS.items() for i, r in items.items()
]
EXPECTED_RECOMMENDATIONS = {
    "1": ["104:33.5", "106:18.0", "105:15.5", "107:5.0"],
    "2": ["106:20.5", "105:15.5", "107:4.0"],
    "3": ["103:24.5", "102:18.5", "106:16.5"],
    "4": ["102:37.0", "105:26.0", "107:9.5"],
    "5": ["107:11.5"],
}


@pytest.fixture
def run(spark, monkeypatch):
    """Provide a CLI runner that uses the test Spark session and returns the exit code."""
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(*args) -> int:
        try:
            return cli.main([str(arg) for arg in args])
        except SystemExit as exc:
            return exc.code

    return run_command


@pytest.fixture
def given(tmp_path):
    """Provide a function that writes input files and returns their directory."""
    return lambda **files: write_files(tmp_path / "in", **files)


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


def read_recommendations_by_user(output_dir: Path) -> dict[str, list[str]]:
    recommendations: dict[str, list[str]] = {}
    for line in read_text(output_dir):
        user, scored_item = line.split("\t")
        recommendations.setdefault(user, []).append(scored_item)
    return recommendations


@pytest.mark.parametrize("command", JOBS)
def test_every_command_has_help_and_requires_paths(run, command):
    assert run(command, "--help") == 0
    assert run(command) == 2


@pytest.mark.parametrize(
    "arguments",
    [
        "no-such-job a b",
        "word-count only-one-path",
        "yearly-max-temperature a b c",
        "page-views a b",
        "dwell-top-positions a b --day tomorrow",
        "dwell-top-positions a b --day 2015-01-01 --cuts 17-9",
        "recommend-top-items a b --top-n 0",
    ],
)
def test_invalid_usage_exits_with_code_2(run, arguments):
    assert run(*arguments.split()) == 2


def test_word_count_reads_multiple_paths_and_preserves_existing_output(
    run, tmp_path, out
):
    first_dir = write_files(tmp_path / "a", one=["a b  a", ""])
    second_dir = write_files(tmp_path / "b", two=["A\tb,"])
    assert run("word-count", first_dir, f"{second_dir}/two", out) == 0
    expected = ["A\t1", "a\t2", "b\t1", "b,\t1"]
    assert sorted(read_text(out)) == expected
    assert run("word-count", first_dir, out) == 1
    assert sorted(read_text(out)) == expected


def test_missing_input_exits_with_code_1(run, tmp_path, out):
    assert run("word-count", tmp_path / "nothing", out) == 1
    assert not out.exists()


def test_distinct_lines_overwrites_existing_output(run, given, tmp_path, out):
    input_dir = given(a=list("abcd"), b=list("dca"), c=list("fc"), d=list("az"))
    assert run("distinct-lines", write_files(tmp_path / "old", x=["stale"]), out) == 0
    assert run("distinct-lines", input_dir, input_dir, out) == 0
    assert sorted(read_text(out)) == list("abcdfz")


def test_output_never_overwrites_input_or_unrelated_files(run, given, tmp_path, out):
    input_dir = given(**{"part-0": ["precious"]})
    assert run("distinct-lines", input_dir, input_dir) == 1
    assert run("distinct-lines", input_dir, tmp_path) == 1
    assert run("distinct-lines", input_dir, write_files(out, notes=["precious"])) == 1
    assert read_text(input_dir) == ["precious"]
    assert (out / "notes").exists()


def test_yearly_max_temperature(run, given, tmp_path, out, capsys):
    input_dir = given(
        a=["2014 01 01 00    -8  -40", "2015 01 01 00 -9999"],
        b=["2014 07 01 12 312", "2016 01"],
    )
    assert run("yearly-max-temperature", input_dir, out, "--strict") == 1
    assert not out.exists()
    assert run("yearly-max-temperature", input_dir, out) == 0
    assert capsys.readouterr().out == "TOO_FEW_FIELDS\t1\n"
    assert run("yearly-max-temperature", input_dir, out, "--missing", -9999) == 1
    assert sorted(read_text(out)) == ["2014\t312", "2015\t-9999"]
    assert (
        run("yearly-max-temperature", input_dir, tmp_path / "real", "--missing", -9999)
        == 0
    )
    assert read_text(tmp_path / "real") == ["2014\t312"]


def test_weather_reading_table(run, given, out, spark, capsys):
    input_dir = given(
        **{"a b+c": ["2014 07 01 12 312"] * 2 + ["2014 07 01 13 0", "2014 13 01 00 5"]}
    )
    assert run("weather-reading-table", input_dir, out, "--missing", 0) == 0
    assert capsys.readouterr().out == "BAD_TIME\t1\nMISSING_VALUE\t1\n"
    assert rows(spark.read.parquet(str(out))) == [
        ("a b+c", datetime(2014, 7, 1, 12), 312)
    ]


def test_station_daily_series_fills_only_short_gaps(run, given, out, spark):
    input_dir = given(
        s=["2014 07 01 00 10", "2014 07 01 12 20", "2014 07 03 00 5", "2014 07 06 00 0"]
    )
    assert run("station-daily-series", input_dir, out, "--max-gap-days", 1) == 0
    series = rows(
        spark.read.parquet(str(out)).selectExpr("day(day)", "readings", "temp")
    )
    assert series == [(1, 2, 15.0), (2, 0, 10.0), (3, 1, 5.0), (6, 1, 0.0)]


def test_oversized_list_fails_unless_segmented(
    run, given, tmp_path, out, monkeypatch, capsys
):
    monkeypatch.setattr(lists, "WHOLE_LIST_BYTES", 5)
    input_dir = given(a=["1 9", "2 9"], b=["3 9"])
    data_dir = tmp_path / "data"
    assert run("ingest", "documents", input_dir, data_dir) == 0
    sources = {
        "caller-index": input_dir,
        "word-document-index": data_dir / "documents.parquet",
    }
    for command, source in sources.items():
        assert run(command, source, out / command) == 1
        assert "--segments" in capsys.readouterr().err and not (out / command).exists()
        assert run(command, source, out / command, "--segments") == 0


def test_caller_index(run, given, out):
    input_dir = given(calls=["c2|110", "c1|110", "c2|110", "c1|120|x", "alone"])
    assert run("caller-index", input_dir, out, "--sep", "|") == 0
    assert sorted(read_text(out)) == ["\talone", "110\tc1,c2,c2", "120|x\tc1"]


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("sorted-distinct-integers", ["-2147483648", "7", "9", "10"]),
        ("number-ascending", ["1\t-2147483648", "2\t7", "3\t9", "4\t9", "5\t10"]),
        ("number-descending", ["1\t10", "2\t9", "3\t9", "4\t7", "5\t-2147483648"]),
    ],
)
def test_integer_sorts(run, given, out, capsys, command, expected):
    input_dir = given(
        a=["10", "9", "+7", " 7", "7.0"], b=["9", "-2147483648", "", "2147483648"]
    )
    assert run(command, input_dir, out) == 0
    assert read_text(out) == expected
    assert capsys.readouterr().out == "NUM_FMT\t4\n"


def test_output_is_globally_sorted_across_part_files(run, given, out, spark):
    values = [(n * 7919) % 1000 - 500 for n in range(3000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert (
            run("number-ascending", given(a=values[:1500], b=values[1500:]), out) == 0
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(out.glob("part-*"))) > 1
    assert read_text(out) == [
        f"{n}\t{value}" for n, value in enumerate(sorted(values), start=1)
    ]


def test_grandparent_pairs_preserves_output_on_strict_failure(run, given, out, capsys):
    input_dir = given(
        links=["tom lucy extra", "jone lucy", "lucy mary", "lucy ben", "orphan", ""]
    )
    assert run("grandparent-pairs", input_dir, out) == 0
    assert capsys.readouterr().out == "NO_CHILD\t1\nNO_PARENT\t1\n"
    assert run("grandparent-pairs", input_dir, out, "--strict") == 1
    assert "NO_PARENT=1" in capsys.readouterr().err
    assert sorted(read_text(out)) == [
        "jone\tben",
        "jone\tmary",
        "tom\tben",
        "tom\tmary",
    ]


def test_matrix_product(run, given, out, capsys):
    a = [f"A,{i},{k},{5 * i + k}" for i in range(2) for k in range(5)][1:]
    b = [f"B,{k},{j},{3 * k + j}" for k in range(5) for j in range(3)][1:]
    assert (
        run("matrix-product", given(cells=[*a, *b, "A,x,0,1", "B,0,0,NaN"]), out) == 0
    )
    assert capsys.readouterr().out == "BAD_INDEX\t1\nBAD_VALUE\t1\n"
    product = [[90, 100, 110], [240, 275, 310]]
    expected = [f"{i},{j}\t{product[i][j]}.0" for i in range(2) for j in range(3)]
    assert sorted(read_text(out)) == expected


def test_matrix_product_with_shape_includes_zero_cells(run, given, out):
    assert (
        run("matrix-product", given(cells=["A,0,0,2", "B,1,1,3"]), out, "--shape", 2, 2)
        == 0
    )
    assert sorted(read_text(out)) == ["0,0\t0.0", "0,1\t0.0", "1,1\t0.0"]


def test_mail_archive_extract_output_is_valid_mail_job_input(run, given, tmp_path, out):
    page = archive_page(
        ("ann", "Q &amp; A", "Mon, 01 Dec, 03:28"),
        ("bob", "Re: Q &amp; A", "Mon, 01 Dec, 04:00"),
    )
    input_dir = given(page=[page.replace("</td>", "</td>\n")])
    mail_dir = tmp_path / "mail"
    assert (
        run(
            "mail-archive-extract",
            input_dir,
            f"{input_dir}/page",
            mail_dir,
            "--year",
            2014,
        )
        == 0
    )
    assert sorted(read_text(mail_dir)) == [
        "ann$$Q & A$$1417404480000",
        "bob$$Re: Q & A$$1417406400000",
    ]
    assert run("thread-replies", mail_dir, out, "--strict") == 0
    assert read_text(out) == ["Q & A\tann\t1"]


def test_messages_containing_delimiter_are_counted(run, given, out, capsys):
    fields = [("a", "$$ fast"), ("b$", "x"), ("c", "5$"), ("d", "$5")]
    page = archive_page(*((*pair, "Mon, 01 Dec, 03:28") for pair in fields))
    assert run("mail-archive-extract", given(page=[page]), out) == 0
    assert (
        capsys.readouterr().out == "HOLDS_SEPARATOR\t3\n" and len(read_text(out)) == 4
    )


@pytest.mark.parametrize(
    ("command", "expected", "report"),
    [
        (
            "thread-replies",
            ["RE: x\tcy\t0", "x\tann\t2", "y\tann\t1"],
            "TOO_FEW_FIELDS\t2\n",
        ),
        ("replies-received", ["ann\t3", "cy\t0"], "TOO_FEW_FIELDS\t2\n"),
        ("replies-sent", ["ann\t1", "bob\t2", "dee\t1"], "TOO_FEW_FIELDS\t1\n"),
    ],
)
def test_mail_jobs(run, given, out, capsys, command, expected, report):
    thread = [
        "ann$$x$$1000",
        "ann$$Re: x$$2000",
        "bob$$Re: x$$3000",
        "bob$$Re: Re: x$$4000$$more",
    ]
    other_lines = [
        "cy$$RE: x$$5000",
        "bob$$y$$6000",
        "ann$$y$$6000",
        "dee$$Re: undated",
        "junk",
    ]
    assert run(command, given(a=thread, b=other_lines), out) == 0
    assert sorted(read_text(out)) == expected
    assert capsys.readouterr().out == report


def test_dwell_top_positions(run, given, out, capsys):
    visits = (
        "A 08:00:00,B 08:30:00,A 09:00:00,B 10:00:00,C 11:00:01,D 11:20:01,A 11:25:01"
    )
    visits += ",E 11:40:01,E 16:30:00,A 17:00:00"
    pings = [("u1", visit[0], f"2015-01-01 {visit[2:]}") for visit in visits.split(",")]
    pings += [("u2", "A", "2015-01-01 12:00:00"), ("u2", "A", "2015-01-02 10:00:00")]
    pings += [("u3", "A", "2015-01-01 16:50:00"), ("u3", "B", "2015-01-01 16:50:00")]
    pings += [("u4", "A", "2015-01-01 xx"), ("u4", "A", "garbage")]
    input_dir = given(
        pos1=[pos_line(*ping) for ping in pings[::2]] + ["two\tfields"],
        net1=[net_line(*ping) for ping in pings[1::2]],
    )
    assert run("dwell-top-positions", input_dir, out, "--day", "2015-01-01") == 0
    assert capsys.readouterr().out == "LINESKIP\t1\nOUTOFTIMESKIP\t3\nTIMESKIP\t1\n"
    assert read_text(out) == [
        "u1|A|00-9|30.0",
        "u1|B|00-9|30.0",
        "u1|A|9-17|75.0",
        "u1|E|9-17|30.0",
        "u1|C|9-17|20.0",
        "u3|B|9-17|10.0",
    ]
    assert (
        run(
            "dwell-top-positions",
            input_dir,
            out,
            "--day",
            "2015-01-02",
            "--cuts",
            "6-11",
        )
        == 0
    )
    given(POS2=[])
    assert run("dwell-top-positions", input_dir, out, "--day", "2015-01-01") == 1
    assert read_text(out) == ["u2|A|6-11|60.0"]


def test_tower_ping_table_loads_or_quarantines_every_input_row(run, given, out, spark):
    valid_line = pos_line("u", "A", "2015-01-02 03:04:05")
    input_dir = given(
        pos=[valid_line, "short"], net=[net_line("u", "A", "never")], other=[valid_line]
    )
    for _ in range(2):
        assert run("tower-ping-table", input_dir, out) == 0
    assert rows(spark.read.parquet(f"{out}/pings/day=2015-01-02")) == [
        ("pos", "u", "A", datetime(2015, 1, 2, 3, 4, 5))
    ]
    assert rows(spark.read.parquet(f"{out}/quarantine").drop("line")) == [
        ("net", "TIMESKIP"),
        ("other", "UNKNOWN_FEED"),
        ("pos", "LINESKIP"),
    ]


@pytest.fixture
def logs(given):
    next_day_line = log_line("192.0.2.2", "02/Jan/2015:11:00:00")
    other_lines = [log_line(path="/about?x"), log_line(status="400")]
    return given(log=[log_line(), log_line(), next_day_line, *other_lines])


def test_page_views_reads_pages_from_file_and_preserves_existing_output(
    run, logs, tmp_path, out
):
    pages_dir = write_files(tmp_path / "pages", tracked=["/about", "/unseen"])
    assert run("page-views", logs, out, "--pages", f"@{pages_dir}/tracked") == 0
    assert run("page-views", logs, out, "--pages", "/about?x") == 1
    assert read_text(out) == ["/about\t3"]


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("page-unique-ips --pages /about --", ["/about\t2"]),
        ("views-by-browser", ['"Browser/5.0 (X11;\t4']),
        ("views-by-hour", ["2015010110\t3", "2015010211\t1"]),
        ("views-by-referer", ["example.com:8080\t4"]),
    ],
)
def test_web_counts(run, logs, out, command, expected):
    assert run(*command.split(), logs, out) == 0
    assert sorted(read_text(out)) == expected


def test_web_tables(run, logs, tmp_path, out, spark):
    assert run("access-log-table", logs, out) == 0
    assert rows(spark.read.parquet(str(out)).groupBy("valid").count()) == [
        (False, 1),
        (True, 4),
    ]
    report_dir = tmp_path / "report"
    for _ in range(2):
        assert run("web-kpi-daily-report", logs, report_dir, "--pages", "/about") == 0
    assert rows(spark.read.parquet(f"{report_dir}/day=2015-01-01/metric=pv")) == [
        ("/about", 2)
    ]


def test_visitor_summaries_support_date_range_queries(run, logs, tmp_path, out):
    summaries_dir = tmp_path / "summaries"
    assert run("visitor-summaries", logs, summaries_dir) == 0
    for first_day, visitors in (("2015-01-01", 2), ("2015-01-02", 1)):
        date_args = ["--first-day", first_day, "--last-day", "2015-01-02"]
        assert run("visitors-between", summaries_dir, out, *date_args) == 0
        assert read_text(out) == [f"/about\t{visitors}"]


def test_visitor_summaries_preserve_existing_days_and_merge_late_logs(
    run, logs, tmp_path, out
):
    summaries_dir = tmp_path / "summaries"
    late_logs = write_files(tmp_path / "late", log=[log_line(), log_line("192.0.2.3")])
    for input_dir in (logs, late_logs):
        assert run("visitor-summaries", input_dir, summaries_dir) == 0
    date_args = ["--first-day", "2015-01-01", "--last-day", "2015-01-02"]
    assert run("visitors-between", summaries_dir, out, *date_args) == 0
    assert read_text(out) == ["/about\t3"]


def test_referrer_attribution_forward_fills_sources_across_days(run, given, out):
    def make_view(day, path, domain):
        return log_line(
            time=f"0{day}/Jan/2015:10:00:00", path=path, referer=f'"http://{domain}/"'
        )

    lines = [
        make_view(1, "/a", "own.test"),
        make_view(2, "/b", "z.test"),
        make_view(2, "/c", "y.test"),
    ]
    lines += [
        make_view(3, "/a", "own.test"),
        make_view(4, "/a", "x.test"),
        make_view(5, "/a", "own.test"),
    ]
    options = ["--pages", "/a", "--own-domain", "own.test"]
    assert run("referrer-attribution", given(log=lines), out, *options) == 0
    assert sorted(read_text(out)) == [
        "/a\t(none)\t1\t1",
        "/a\tx.test\t0\t2",
        "/a\ty.test\t3\t1",
    ]


def test_recommender_stages_run_individually(run, given, tmp_path, out, spark, capsys):
    input_dir = given(ratings=[*RATING_LINES, "x\t101\t1", "6\t101"])
    vectors_dir, counts_dir, items_dir, partials_dir = (
        str(tmp_path / name) for name in "vcip"
    )
    assert run("user-vectors", input_dir, vectors_dir) == 0
    assert capsys.readouterr().out == "BAD_RATING\t1\nBAD_USER\t1\n"
    assert run("item-cooccurrence", vectors_dir, counts_dir, "--from-vectors") == 0
    assert rows(spark.read.parquet(counts_dir).selectExpr("count(*)", "sum(n)")) == [
        (43, 93)
    ]
    assert run("item-ratings", input_dir, items_dir) == 0
    assert run("partial-scores", counts_dir, items_dir, partials_dir) == 0
    partials_df = spark.read.parquet(partials_dir)
    assert rows(partials_df.selectExpr("count(*)", "sum(partial)")) == [(135, 1142)]
    assert run("rank-unseen-items", partials_dir, items_dir, out) == 0
    assert read_recommendations_by_user(out) == EXPECTED_RECOMMENDATIONS


def test_recommender_pipeline_resumes_from_failed_stage(
    run, given, tmp_path, out, monkeypatch
):
    def raise_cluster_error(*args):
        raise OSError("the cluster went away")

    stale_dir = write_files(
        tmp_path / "stale", ratings=["1\t1\t1", "1\t2\t1", "2\t1\t1"]
    )
    assert run("recommend-top-items", stale_dir, out, "--top-n", 2) == 0
    input_dir = given(ratings=RATING_LINES)
    with monkeypatch.context() as patch:
        patch.setattr(item_scores, "count_cooccurrence", raise_cluster_error)
        assert run("recommend-top-items", input_dir, out, "--top-n", 2) == 1
    assert not (out / "recommendations").exists()

    given(ratings=["the first stage is stored and must not run again"])
    assert run("recommend-top-items", input_dir, out, "--top-n", 3, "--resume") == 1
    assert run("recommend-top-items", input_dir, out, "--top-n", 2, "--resume") == 0
    expected = {
        user: scored_items[:2]
        for user, scored_items in EXPECTED_RECOMMENDATIONS.items()
    }
    assert read_recommendations_by_user(out / "recommendations") == expected


def test_saved_rating_model_predicts_without_retraining(run, given, tmp_path, out):
    model_dir = tmp_path / "model"
    assert run("train-rating-model", given(ratings=RATING_LINES), model_dir) == 0
    pairs_dir = write_files(tmp_path / "pairs", wanted=["1\t104", "99\t999"])
    assert run("predict-ratings", model_dir, pairs_dir, out) == 0
    known, cold_start = (float(line.split("\t")[2]) for line in sorted(read_text(out)))
    assert 2 <= known <= 5
    assert cold_start == pytest.approx(74.5 / 21)


def test_named_queries_run_over_ingested_files(run, given, tmp_path, out, spark):
    data_dir = tmp_path / "data"
    assert (
        run("ingest", "number_lines", given(a=["3", "x", "3"], b=["1"]), data_dir) == 0
    )
    assert run("query", "sorted_distinct_integers", data_dir, out) == 0
    assert rows(spark.read.parquet(str(out))) == [(1,), (3,)]

    quality_dir = tmp_path / "quality"
    assert run("input-quality-report", data_dir, quality_dir) == 0
    assert rows(spark.read.parquet(f"{quality_dir}/report").drop("source")) == [
        ("a", 3, 2, 1, 1),
        ("b", 1, 1, 0, 0),
    ]
    quarantine_df = spark.read.parquet(f"{quality_dir}/quarantine")
    assert rows(quarantine_df) == [("a", "NUM_FMT", "x", "number_lines")]


def test_document_index_is_written_as_a_table(run, given, tmp_path, out, spark):
    assert (
        run("ingest", "documents", given(a=["x y", "x"], b=["y"]), tmp_path / "data")
        == 0
    )
    assert run("word-document-index", tmp_path / "data" / "documents.parquet", out) == 0
    assert rows(spark.read.parquet(str(out)).drop("postings")) == [
        ("x", 1, 2),
        ("y", 2, 2),
    ]


def test_load_and_export(run, logs, tmp_path, out, spark):
    store_dir = tmp_path / "store"
    for _ in range(2):
        assert (
            run("load", "daily-page-views", logs, store_dir, "--batch-id", "2015/01/02")
            == 0
        )
    assert (
        run(
            "load",
            "daily-page-views",
            logs,
            store_dir,
            "--batch-id",
            "b",
            "--year",
            2015,
        )
        == 1
    )
    assert run("export", store_dir / "daily", out) == 0
    assert rows(spark.read.parquet(str(out)).where("request = '/about'")) == [
        (date(2015, 1, 1), "/about", 1, 1),
        (date(2015, 1, 2), "/about", 1, 1),
    ]


def test_streams_resume_from_checkpoint(run, given, tmp_path, out, spark):
    counts_dir = tmp_path / "counts"
    lines_dir = tmp_path / "lines"
    for files in ({"one": ["a b", "a"]}, {"two": ["a", "c"]}):
        assert run("stream", "word-counts", given(**files), counts_dir) == 0
        assert run("stream-distinct-lines", given(), lines_dir) == 0
    assert run("export", counts_dir / "counts", out) == 0
    assert rows(spark.read.parquet(str(out))) == [("a", 3), ("b", 1), ("c", 1)]
    assert rows(spark.read.parquet(f"{lines_dir}/lines")) == [("a",), ("a b",), ("c",)]
