"""Tests for mail archive page parsing. All pages, including malformed ones, are synthetic."""

from __future__ import annotations

import html
from datetime import datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from batchlens.plans.mail import (
    mail_archive_extract,
    mail_archive_merge,
    mail_member_report,
)
from batchlens.plans.mail_sql import MAIL_TOPICS
from batchlens.records.archive_page import extract_messages
from tests.helpers import rows, run_sql
from tests.odd_tables import archive_page

CELLS = '<td class="author">ann</td><td class="subject"><a>hi</a></td><td class="date">now</td>'
ROW = f"<tr>{CELLS}</tr>"
MESSAGE = ("ann", "hi", "now")


def wrap_in_message_table(body: str) -> str:
    return f'<table id="msglist"><thead><tr><th>By</th></tr></thead><tbody>{body}</tbody></table>'


@pytest.mark.parametrize(
    ("page", "count"),
    [
        ("", 0),
        (f"<table><thead></thead><tbody>{ROW}</tbody></table>", 0),
        (f'<table id="msglist"><tbody>{ROW}</tbody></table>', 0),
        (f"<!-- {wrap_in_message_table(ROW)} -->", 0),
        (f"<script>'{wrap_in_message_table(ROW)}'</script>", 0),
        (wrap_in_message_table(ROW.replace("author", "author-badge")), 0),
        (wrap_in_message_table(f"{ROW}<!-- {ROW} -->") + wrap_in_message_table(ROW), 1),
        (
            wrap_in_message_table(ROW).replace(
                "</table>", f"<tfoot>{ROW}</tfoot></table>"
            ),
            1,
        ),
        (
            wrap_in_message_table(
                ROW.replace("td", "TD").replace('"author"', "'odd  author'")
            ),
            1,
        ),
        ("<p>open<br><![bogus]><![if x]></div>" + wrap_in_message_table(ROW), 1),
        (
            wrap_in_message_table(ROW * 2)
            .replace("</td>", "")
            .replace("</tr>", "")
            .replace("</thead>", ""),
            2,
        ),
        (
            wrap_in_message_table(ROW * 2)
            .replace("<tbody>", "")
            .replace("</tbody>", ""),
            2,
        ),
        (wrap_in_message_table(ROW.replace("ann", "<b>ann") + ROW), 2),
        ("<div>" + wrap_in_message_table(ROW.replace("ann", "ann</div></i>") + ROW), 2),
        (
            wrap_in_message_table(
                ROW.replace("ann", "<table><tr><td>ann</td></tr></table>") + ROW
            ),
            2,
        ),
        (wrap_in_message_table(ROW * 2).removesuffix("</td></tr></tbody></table>"), 2),
    ],
)
def test_extracts_only_message_rows(page, count):
    assert list(extract_messages(page)) == [MESSAGE] * count


def test_decodes_entities_and_uses_only_link_text_for_subject():
    row = (
        '<tr><td class="author">\n <img src="x"><span>d&#x27;Ann</span>\t&eacute;&nbsp;</td>'
        '<td class="author">second</td>'
        '<td class="subject">&gt; <a>Re: <b>Q</b> &amp;\n A</a> and <a> </a><a>[file]</a></td>'
        '<td class="date"> now </td></tr>'
    )
    assert list(extract_messages(wrap_in_message_table(row))) == [
        ("d'Ann \xe9\xa0", "Re: Q & A [file]", "now")
    ]


WORDS = st.lists(st.text("ab<>&\"'/;#\u00e9\u4e16", min_size=1), min_size=1).map(
    " ".join
)


@given(st.lists(st.tuples(WORDS, WORDS, WORDS), max_size=5))
def test_rendered_messages_round_trip(messages):
    page = archive_page(*(tuple(map(html.escape, message)) for message in messages))
    assert list(extract_messages(page)) == messages


HTML_FRAGMENTS = [
    *wrap_in_message_table(ROW).replace("><", ">|<").split("|"),
    "<",
    "<![",
    "&#",
    "<!--",
]


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_parser_does_not_raise_on_malformed_html(fragments):
    list(extract_messages("".join(fragments)))


def test_skips_incomplete_and_undated_rows_and_keeps_duplicates(spark, odd_dir):
    question = ("ann", "Q & A", datetime(2015, 12, 1, 3, 28))
    reply = ("Ann", "Re: Q & A", datetime(2015, 12, 2, 10))
    assert rows(mail_archive_extract(spark, odd_dir)) == [
        (-4, *question),
        (-4, *question),
        (1, *question),
        (2**63 - 1, *reply),
    ]


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_archive_merge_and_member_report_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    pages_by_message: dict[tuple, set[int]] = {}
    for page_id, *message in rows(mail_archive_extract(spark, data_dir)):
        pages_by_message.setdefault(tuple(message), set()).add(page_id)
    merged = [
        (*message, min(ids), max(ids), len(ids))
        for message, ids in pages_by_message.items()
    ]
    assert rows(mail_archive_merge(spark, data_dir)) == sorted(merged)

    messages = pages_by_message.keys() | {
        row[:3] for row in rows(run_sql(data_dir, MAIL_TOPICS))
    }
    counts = {sender: [0, 0, 0, 0] for sender, _, _ in messages}
    topic_owners: dict[str, str] = {}
    for sender, subject, _ in sorted(
        messages, key=lambda message: (message[2], message[0])
    ):
        topic = subject.replace("Re:", "").strip("".join(map(chr, range(33))))
        counts[sender][0] += 1
        counts[sender][1] += "Re:" in subject
        counts[sender][2] += topic not in topic_owners
        owner = topic_owners.setdefault(topic, sender)
        counts[owner][3] += owner != sender
    report = sorted((sender, *metrics) for sender, metrics in counts.items())
    assert rows(mail_member_report(spark, data_dir)) == report
