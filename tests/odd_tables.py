"""A small edge-case dataset. All addresses, numbers and names are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from batchlens.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
LOWEST_LONG, HIGHEST_LONG = -(2**63), 2**63 - 1

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us"),
}


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table in SCHEMAS as Parquet; those missing from `tables` are written empty."""
    for name, columns in SCHEMAS.items():
        fields = [column.split() for column in columns.split(", ")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
        )
    return str(data_dir)


def log_line(
    address: str = "192.0.2.1",
    time: str = "01/Jan/2015:10:00:00",
    path: str = "/about",
    status: str = "200",
    size: str = "512",
    referer: str = '"http://example.com:8080/a"',
    agent: str = '"Browser/5.0 (X11; Linux) Engine"',
) -> str:
    return f'{address} - - [{time} +0800] "GET {path} HTTP/1.1" {status} {size} {referer} {agent}'


def pos_line(imsi: str, position: str, time: str) -> str:
    return f"{imsi}\tdevice\t1\t{position}\t{time}"


def net_line(imsi: str, position: str, time: str) -> str:
    return f"{imsi}\tdevice\t{position}\t{time}\thttp://example.com/"


def archive_page(*messages: tuple[str, str, str]) -> str:
    body = "".join(
        f'<tr><td class="author">{sender}</td><td class="subject"><a href="m">{subject}</a></td>'
        f'<td class="date">{date}</td></tr>'
        for sender, subject, date in messages
    )
    return f'<table id="msglist"><thead><tr><th>By</th></tr></thead><tbody>{body}</tbody></table>'


def _make_ingested_rows(prefix: str, lines: list[str]) -> list[tuple]:
    """Distribute lines round-robin over four files whose arrival order is unrelated to content."""
    start = datetime(2015, 1, 1, 20)
    return [
        (
            f"{prefix}-{i % 4}",
            start + timedelta(hours=i % 4, seconds=len(prefix) - 3),
            line,
        )
        for i, line in enumerate(lines)
    ]


def _make_file_rows(prefix: str, lines: list[str]) -> list[tuple]:
    return [(name, line) for name, _, line in _make_ingested_rows(prefix, lines)]


_random = random.Random(7)
_randrange = _random.randrange

# These two characters sort in opposite order by UTF-16 code unit and by code point.
EMOJI, LAST_BMP = chr(0x1F600), chr(0xFFFF)
CJK = chr(0x4E16)
ARABIC_SEVEN = "\N{ARABIC-INDIC DIGIT SEVEN}"

_TEXT = [
    *[
        "a b  a",
        "A\tb,",
        "",
        "",
        " ",
        "a b  a",
        "a b  a ",
        "x\x0by\x0cz",
        "no\xa0break",
        "a a a a",
    ],
    "caf\xe9 cafe\N{COMBINING ACUTE ACCENT}",
    f"{EMOJI} {LAST_BMP} {CJK}",
    "next\x85line\N{LINE SEPARATOR}here",
]

_VALID_NUMBERS = [
    "10",
    "9",
    "+7",
    "007",
    "9",
    "-2147483648",
    "2147483647",
    "-0",
    "0" * 300 + "5",
]
_INVALID_NUMBERS = [
    " 7",
    "7 ",
    "7.0",
    "",
    "2147483648",
    "-2147483649",
    "+",
    "--1",
    "1e3",
    ARABIC_SEVEN,
]
_NUMBERS = _VALID_NUMBERS + _INVALID_NUMBERS + ["7\N{LINE SEPARATOR}"] + ["0"] * 9

_WEATHER = [
    "2014 01 01 00    -8   -40 10122",
    "2014 07 01 12   312",
    "\t2014\t07\t02\t12\t+312",
    "2015 01 01 00 -9999",
    "2016 01",
    "",
    "year month day hour temp",
    "14 01 01 00 5",
    "2014 02 30 00 900",
    "2014 1 01 00 901",
    "2014 01 01 24 902",
    "2014 01 01 00 1.5",
    "2012 02 29 23 2147483647",
    "2012 02 29 22 2147483647",
    "2013 03 10 02 -2147483648",
    "2014 12 31 23 7",
    "0000 01 01 00 3",
    "1500 06 01 00 4",
    *["2014 07 01 12 312"] * 8,
]

_CALLS = [
    *["c2 110", "c1 110", "c2 110", "c1 120", "c2 110", "c2 110", "x y", "y x"],
    *["alone", "", " 110", "c1 ", "c1  110", "c1 c2 c3", "c1\t110", "c1 c1"],
    *[f"{caller} 110" for caller in (EMOJI, LAST_BMP)],
    *[f"hub p{n}" for n in range(12)],
    *[f"p{n} hub" for n in range(11)],
    *[f"p{_randrange(8)} p{_randrange(8)}" for _ in range(40)],
    *["p0 tail1", "tail2 tail1"],
]

_MAIL = [
    "ann$$x$$1000",
    "ann$$Re: x$$2000",
    "bob$$Re: x$$2999",
    "bob$$Re: Re: x$$4000",
    "cy$$RE: x$$5000",
    "bob$$y$$6000",
    *["ann$$y$$6000"] * 2,
    "bob$$Re:$$0",
    "ann$$Re:$$9",
    " ann\t$$\x01CoRe: z $$ 08 03 02:30 $$extra",
    "a#b$$RRe:e: z$$29 02 10:00",
    "Ann$$RRe:e: z$$31 12 23:59",
    "ann$$Q & A$$01 12 03:28",
    "eve$$Re: x$$9999999999999",
    "dee$$$Re: x$$7",
    *["", "ann", "cy$$Re: y", "$$Re: x$$1", "dee$$$$1"],
    *[
        f"dee$$Re: x$${date}"
        for date in ("", "-5", "1" * 14, "1 1 10:00", ARABIC_SEVEN)
    ],
]

_QUESTION_MESSAGE = ("ann", "Q &amp; A", "Mon, 01 Dec, 03:28")
_PAGES = [
    (1, archive_page(_QUESTION_MESSAGE, ("", "lost", "Mon, 01 Dec, 04:00"))),
    (2, None),
    (3, "<html><body>Not found</body></html>"),
    (-4, archive_page(_QUESTION_MESSAGE, _QUESTION_MESSAGE).replace("Mon", "Xyz")),
    (HIGHEST_LONG, archive_page(("Ann", "Re: Q &amp; A", "Tue, 02 Dec, 10:00"))),
    (6, archive_page(("bob", "x", "Sun, 29 Feb, 10:00"), ("bob", "x", "n/a"))),
]


def _random_view() -> str:
    time = f"0{1 + _randrange(3)}/Jan/2015:0{_randrange(3)}:{_randrange(6)}0:00"
    return log_line(f"10.0.0.{_randrange(6)}", time, f"/p{_randrange(12)}")


_CLICK_PATH = "/a /b /b?x /a /b ? /c /c /c /a /b /d /e /f".split()

_LOG = [
    *[log_line()] * 5,
    *[
        log_line(status=status)
        for status in ("399", "400", "503", "x", "+200", "-1", "9" * 11)
    ],
    *[
        log_line(path=path)
        for path in ("/about?x=1", "/About", "/about/", "?", "/faq", "/faq")
    ],
    *[log_line(size=size) for size in ("-", "9000000000", "9" * 20, "-5", "1.5")],
    *[
        log_line(referer=f'"{url}"')
        for url in ("-", "/local/path", "https://a.example", "http://")
    ],
    *[
        log_line(referer=f'"{url}"')
        for url in ("HTTP://A/b", "hthttp://tps://c/d", f"{CJK}/{CJK}")
    ],
    *[
        log_line(agent=agent)
        for agent in ('"bare"', '"bare"   ', '"two  spaces"', "", "\t")
    ],
    *[
        log_line(time=f"01/Jan/2015:{t}")
        for t in ("10:30:00", "11:00:01", "23:50:00", "24:00:00")
    ],
    *[log_line(time=t) for t in ("02/Jan/2015:00:10:00", "02/Jan/2015:10:59:59", "-")],
    *[log_line(time=f"{day}/2015:10:00:00") for day in ("31/Feb", "1/Jan", "01/01")],
    *[
        log_line("2001:db8::1", t)
        for t in ("08/Mar/2015:02:30:00", "31/Dec/1969:23:59:59")
    ],
    *[log_line(""), " " + log_line(), "", "cut short", log_line().replace("[", " ")],
    *[log_line("192.0.2.77", f"03/Jan/2015:0{n}:00:00", f"/p{n}") for n in range(10)],
    *[_random_view() for _ in range(60)],
    # Sessions with staggered start times on one long click path, with repeated and empty pages.
    *[
        log_line(
            f"tour{offset}", f"04/Jan/2015:0{minute // 60}:{minute % 60:02d}:00", path
        )
        for offset in range(4)
        for minute, path in zip(range(4 * offset, 150 - 9 * offset, 11), _CLICK_PATH)
    ],
]

# Each subscriber's pings in January 2015, as position, day and time.
_TIMELINES = {
    "u1": """A 01 08:00:00, B 01 08:30:00, A 01 09:00:00, B 01 10:00:00, C 01 11:00:01,
             D 01 11:20:01, A 01 11:25:01, E 01 11:40:01, E 01 16:30:00, A 01 17:00:00""",
    "u2": "A 01 12:00:00",
    " u2": "A 01 12:10:00",
    "u3": "10 01 16:50:00, 9 01 16:50:00, 9 01 16:50:00, H 01 23:45:00",
    "u4": """A 01 23:00:00, A 02 00:00:00, B 02 00:00:01, B 02 23:59:59, A 03 00:59:59,
             A 03 02:00:00""",
    "u5": "A 01 23:30:00, A 02 12:00:00, A 02 12:20:00, A 03 00:10:00,"
    + ",".join(
        f"{'B' if hour == 12 else 'A'} 02 {hour:02d}:10:00" for hour in range(24)
    ),
    "u6": f"{LAST_BMP} 01 08:59:00, {EMOJI} 01 08:59:00",
    "u9": "A 01 23:00:00, A 02 00:00:00, A 02 00:29:59, A 02 23:10:00, A 03 00:10:00",
}
_PINGS = [
    *[
        (imsi, position, f"2015-01-{day} {time}")
        for imsi, timeline in _TIMELINES.items()
        for position, day, time in map(str.split, timeline.split(","))
    ],
    ("", "A", "2015-01-01 10:00:00"),
    ("u7", "", "2015-01-01 10:00:00"),
    *[
        ("u7", "A", time)
        for time in ("", "garbage", "2015-02-30 10:00:00", "2015-01-01 xx")
    ],
    *[
        ("u7", "A", f"2015-01-01 {t}")
        for t in ("09:61:00", "9:00:00", "10:00:00 ", "23:59:60")
    ],
    ("u8", "A", "2015-03-08 02:30:00"),
    ("u8", "A", "1969-12-31 23:30:00"),
    ("u8", "A", "1970-01-01 00:10:00"),
]
_MALFORMED_PINGS = ["", "u7\tdevice", "u7\td\tA\tA\t\t\t", "\t\t\t\t\t"]

_LINKS = [
    *[
        (child, parent)
        for child in ("tom", "jone")
        for parent in ("lucy", "jack", "step")
    ],
    *[("lucy", "mary"), ("lucy", "ben"), ("jack", "mary"), ("\tjack ", "alice\x01")],
    *[("tom", "lucy")] * 4,
    *[("lucy", "mary")] * 2,
    *[
        ("self", "self"),
        ("x", "y"),
        ("y", "x"),
        ("x", "x"),
        ("Tom", "\xe9"),
        (LAST_BMP, EMOJI),
    ],
    *[(None, "p"), ("c", None), ("d", None), ("", "p"), ("e", " "), (None, None)],
    *[(f"kid{n}", "ben") for n in range(7)],
    *[(f"ring{n}", f"ring{(n + 1) % 5}") for n in range(5)],
    *[(f"line{n}", f"line{n + 1}") for n in range(9)],
]

_CELLS = [
    *[("A", _randrange(7), _randrange(6), _randrange(-4, 10) / 4) for _ in range(30)],
    *[("B", _randrange(6), _randrange(5), _randrange(-8, 9) / 4) for _ in range(20)],
    *[("A", 2**40, 99, 0.0), ("A", 8, 1, 1.0), ("A", 8, 1, -1.0)],
    *[("a", 1, 7, 2.0), ("", 77, 8, 1.0)],
    *[(None, 0, 0, 1.0), ("A", None, 0, 1.0), ("A", 0, None, 1.0), ("A", 9, 0, None)],
    *[("A", 10, 0, NAN), ("B", 0, 11, INF), ("B", 0, 12, -INF)],
]

_RATINGS = [
    *[
        (user, item, _randrange(2, 11) / 2, _random.choice([None, 1, 2, 3, 4, 5]))
        for user in range(14)
        for item in (_random.sample(range(8), 5) if user else range(16))
    ],
    *[(1, 2, 1.0, 9), (1, 2, 5.0, None), (1, 2, 2.0, 9), (1, 2, 2.0, 9)],
    *[(50, 50, 3.0, None), (-3, -8, -2.0, 1), (-3, 1, 0.0, 1)],
    *[(HIGHEST_LONG, LOWEST_LONG, 4.0, 2), (HIGHEST_LONG, 3, 4.0, 1)],
    *[(60, LOWEST_LONG, 1.0, None), (60, 61, 1.0, None)],
    *[
        (None, 1, 3.0, 1),
        (1, None, 3.0, 1),
        (70, 1, None, 1),
        (70, 2, NAN, 1),
        (70, 3, INF, 1),
    ],
]

EDGE_CASE_ROWS = {
    "access_log": _make_ingested_rows("web", _LOG),
    "call_lines": _make_file_rows("calls", _CALLS),
    "documents": [
        *enumerate(_TEXT, start=-3),
        (100, None),
        (2**40, "a\nb\r\na b  a\n"),
    ],
    "family_links": _LINKS,
    "mail_lines": _make_ingested_rows("mail", _MAIL),
    "mail_pages": _PAGES,
    "matrix_cells": _CELLS,
    "number_lines": _make_file_rows("numbers", _NUMBERS),
    "ratings": _RATINGS,
    "text_lines": _make_file_rows("text", _TEXT),
    "tower_lines": [
        *_make_ingested_rows(
            "pos", [pos_line(*ping) for ping in _PINGS] + _MALFORMED_PINGS
        ),
        *_make_ingested_rows(
            "net", [net_line(*ping) for ping in _PINGS[::-2]] + _MALFORMED_PINGS
        ),
        *_make_ingested_rows("net2", [net_line(*ping) for ping in _PINGS[:9]]),
        *_make_ingested_rows("POS", [pos_line(*_PINGS[0])]),
    ],
    "tracked_pages": [("/about",), ("/faq",), ("/p1",), ("/unseen",)],
    "weather_lines": _make_file_rows("station", _WEATHER),
}
