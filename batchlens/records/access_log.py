"""Parse combined-format web server logs by token position after splitting on single spaces::

address identity user [time zone] "method path protocol" status bytes "referrer" "agent ..."
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchlens.functions.numbers import parse_integer
from batchlens.functions.text import split_fields
from batchlens.functions.times import hour_label, parse_utc, utc_day
from batchlens.operators.projection import compute_once
from batchlens.operators.quality import REASON_COLUMN, first_matching_reason

# Token index of each field. The user agent requires at least one token and is truncated to two.
ADDRESS = 0
IDENTITY = 1
TIME = 3
PATH = 6
STATUS = 8
BYTES = 9
REFERER = 10
AGENT = 11

TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss"
MIN_ERROR_STATUS = 400
MIN_SERVER_ERROR_STATUS = 500

# Shorter referrers, such as "-", are not URLs. All others have URL_STRIP_TOKENS removed in order.
MIN_URL_LENGTH = 8
URL_STRIP_TOKENS = ('"', "http://", "https://")

TABLE_COLUMNS = (
    "file_name",
    "remote_addr",
    "remote_user",
    "time_local",
    "request",
    "status",
    "body_bytes_sent",
    "http_referer",
    "http_user_agent",
    "valid",
    "ts",
    "hour",
    "referer_domain",
)

Pages = DataFrame | Sequence[str]


def parse_access_log(lines: DataFrame) -> DataFrame:
    """Parse log lines, marking successful requests ``valid`` and adding a ``reason`` to the rest.

    All fields are null if a line is too short to include a user agent. A malformed timestamp or
    size becomes null without invalidating the row. The time zone offset is ignored: the server's
    local time is treated as UTC.
    """
    tokenized = compute_once(
        lines, "_tokens", split_fields(F.rtrim("line"), " ", AGENT + 2)
    )
    length_checked = tokenized.withColumn(
        "_tokens", F.when(F.size("_tokens") > AGENT, F.col("_tokens"))
    )

    def get_token(index: int) -> Column:
        return F.get("_tokens", index)

    time_local = F.substr(get_token(TIME), F.lit(2))
    parsed = length_checked.withColumns(
        {
            "remote_addr": get_token(ADDRESS),
            "remote_user": get_token(IDENTITY),
            "time_local": time_local,
            "request": get_token(PATH),
            "status": parse_integer(get_token(STATUS)),
            "body_bytes_sent": parse_integer(get_token(BYTES), "bigint"),
            "http_referer": get_token(REFERER),
            "http_user_agent": F.array_join(F.slice("_tokens", AGENT + 1, 2), " "),
            "ts": parse_utc(time_local, TIME_PATTERN),
        }
    )
    is_error = F.col("status") >= MIN_ERROR_STATUS
    return parsed.withColumns(
        {
            "valid": F.coalesce(~is_error, F.lit(False)),
            "hour": hour_label("ts"),
            "page": F.substring_index("request", "?", 1),
            "referer_domain": referer_domain(F.col("http_referer")),
            REASON_COLUMN: first_matching_reason(
                (F.isnull("_tokens"), "TOO_FEW_FIELDS"),
                (F.isnull("status"), "BAD_STATUS"),
                (is_error, "ERROR_STATUS"),
            ),
        }
    ).drop("_tokens")


def referer_domain(referer: Column) -> Column:
    """Extract a referrer's host and port. Bare paths and values too short for a URL are kept whole."""
    stripped = referer
    for token in URL_STRIP_TOKENS:
        stripped = F.replace(stripped, F.lit(token))
    domain = F.regexp_extract(stripped, r"(?s)\A(?:/.*|[^/]*)", 0)
    return F.when(F.length(referer) < MIN_URL_LENGTH, referer).otherwise(domain)


def access_log_table(lines: DataFrame) -> DataFrame:
    """Return one typed row per log line, including invalid lines."""
    return parse_access_log(lines).select(*TABLE_COLUMNS)


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Filter to page views, defined as complete log lines with a status below 400."""
    return requests.where("valid")


def filter_timestamped_requests(requests: DataFrame) -> DataFrame:
    """Filter to rows with a valid timestamp and add a ``day`` column."""
    timestamped = compute_once(requests, "ts").where(F.isnotnull("ts"))
    return timestamped.withColumns({"day": utc_day("ts"), "hour": hour_label("ts")})


def views(lines: DataFrame) -> DataFrame:
    """Parse raw lines and return the successful requests."""
    return filter_valid_requests(parse_access_log(lines))


def parse_timestamped_views(lines: DataFrame) -> DataFrame:
    """Parse raw lines and return the successful requests that have a valid timestamp."""
    return filter_timestamped_requests(views(lines))


def tracked_pages(requests: DataFrame, pages: Pages) -> DataFrame:
    """Filter to rows whose ``request``, including any query string, exactly matches one of ``pages``."""
    if isinstance(pages, DataFrame):
        return requests.join(pages, F.col("request") == F.col("page_path"), "left_semi")
    return requests.where(is_tracked(pages))


def is_tracked(pages: Pages) -> Column:
    """Check whether ``request`` is in ``pages``, a list or a DataFrame with a ``page_path`` column."""
    page_paths = (
        pages.select("page_path") if isinstance(pages, DataFrame) else list(pages)
    )
    return F.col("request").isin(page_paths)
