"""PII detectors, each defined by a regex, a validator and context keywords.

Every pattern runs in linear time. Repeated groups are possessive, since the JVM would otherwise
recurse once per repetition, and matching never restarts inside a run that has already failed.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.llm.checksums import (
    digit_count,
    passes_luhn,
    passes_mod_97,
    passes_weighted_sum,
)


@dataclass(frozen=True)
class Detector:
    """A rule that assigns ``score`` to matches of ``pattern`` that pass the ``confirms`` validator.

    The pattern must never match an empty span. Nearby ``supporting`` keywords raise the score, and
    ``contrary`` keywords lower it. ``needs`` is a substring of every match, used as a prefilter to
    skip documents without it.
    """

    kind: str
    pattern: str
    score: float
    confirms: Callable[[Column], Column] = F.isnotnull
    supporting: str = ""
    contrary: str = ""
    needs: str = ""


# Country codes by IBAN length (ISO 13616).
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}

_CATALOGUE_WORDS = "order invoice isbn sku serial tracking part"


def _with_word_boundaries(pattern: str) -> str:
    """Wrap ``pattern`` so that it cannot match inside a longer word or number."""
    return rf"(?<![0-9A-Za-z])(?<![0-9][.-])(?:{pattern})(?![0-9A-Za-z]|[.-][0-9])"


def _iban_pattern() -> str:
    alternatives = (
        f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[0-9A-Z]){{{length - 4}}}"
        for length, countries in IBAN_LENGTHS.items()
    )
    return "(?=[A-Z]{2}[0-9])" + _with_word_boundaries("|".join(alternatives))


def _is_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_ipv6(value: Column) -> Column:
    """Require eight groups, or three to seven with one ``::``; fewer usually means source code."""
    groups, double_colons = (
        F.regexp_count(value, F.lit(pattern)) for pattern in ("[^:]+", "::")
    )
    is_complete = ((double_colons == 0) & (groups == 8)) | (
        (double_colons == 1) & groups.between(3, 7)
    )
    return is_complete & ~value.rlike(":::|^:[^:]|[^:]:$")


def _is_card(value: Column) -> Column:
    return F.when(digit_count(value).between(13, 19), passes_luhn(value))


def _is_date(value: Column) -> Column:
    normalized = F.translate(value, "./", "--")
    field_orders = ("$1-$2-$3", "$3-$2-$1", "$3-$1-$2")
    dates = (
        F.regexp_replace(normalized, "(.+)-(.+)-(.+)", order).try_cast("date")
        for order in field_orders
    )
    return F.coalesce(*dates).isNotNull()


EMAIL = Detector(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    0.875,
    supporting="email mail contact write",
    contrary="noreply placeholder",
    needs="@",
)
IP = Detector(
    "ip",
    r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    0.75,
    _is_ipv4,
    supporting="ip address host client login",
    contrary="version release section",
)
CARD = Detector(
    "card",
    r"[0-9](?:[\x20-]?[0-9])++",
    0.75,
    _is_card,
    supporting="card credit debit visa mastercard amex expires cvv",
    contrary=_CATALOGUE_WORDS,
)
PHONE = Detector(
    "phone",
    r"\+[0-9][\x20().0-9-]+[0-9]",
    0.75,
    lambda value: digit_count(value).between(9, 15),
    supporting="phone telephone tel call mobile cell fax",
    contrary=_CATALOGUE_WORDS,
    needs="+",
)
IBAN = Detector(
    "iban",
    _iban_pattern(),
    0.875,
    passes_mod_97,
    supporting="iban bank account transfer bic",
)
IPV6 = Detector(
    "ipv6",
    r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{0,4}+:){2,7}+[0-9A-Fa-f]{0,4}+(?!:?[0-9A-Za-z])",
    0.625,
    _is_ipv6,
    supporting=f"{IP.supporting} ipv6",
    contrary="fingerprint",
    needs=":",
)
SOCIAL_SECURITY = Detector(
    "ssn",
    "(?=[0-9])" + _with_word_boundaries("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
    0.5,
    lambda value: ~value.rlike("^(000|666|9)|-00-|-0000"),
    supporting="ssn social security taxpayer",
    contrary=_CATALOGUE_WORDS,
    needs="-",
)
HEALTH_NUMBER = Detector(
    "health_number",
    "(?=[0-9])" + _with_word_boundaries("[0-9]{3} ?[0-9]{3} ?[0-9]{4}"),
    0.375,
    lambda value: passes_weighted_sum(value, range(10, 0, -1), 11),
    supporting="nhs patient",
    contrary=_CATALOGUE_WORDS,
)
LOCAL_PHONE = Detector(
    "local_phone",
    r"(?=[(0-9])(?<!\+[0-9]{1,3} )"
    + _with_word_boundaries(r"(?:\([0-9]{3}\) ?|[0-9]{3}-)[0-9]{3}-[0-9]{4}"),
    0.375,
    lambda value: value.rlike(r"^\(?[2-9]..\D+[2-9]"),
    supporting=PHONE.supporting,
    contrary=_CATALOGUE_WORDS,
    needs="-",
)
BIRTH_DATE = Detector(
    "birth_date",
    "(?=[0-9])"
    + _with_word_boundaries(
        "[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
    ),
    0.25,
    _is_date,
    supporting="born birth birthday dob",
)

# High-confidence detectors: no context can lower their score below the default threshold.
PLAIN_DETECTORS = (EMAIL, IP, CARD, PHONE)

DETECTORS = (
    *PLAIN_DETECTORS,
    IBAN,
    IPV6,
    SOCIAL_SECURITY,
    HEALTH_NUMBER,
    LOCAL_PHONE,
    BIRTH_DATE,
)
