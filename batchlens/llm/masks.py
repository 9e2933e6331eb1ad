"""Masks for redacting personal data. A mask maps a span's kind and text to its replacement."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from batchlens.llm.detectors import EMAIL

Mask = Callable[[Column, Column], Column]


def by_kind(kind: Column, value: Column) -> Column:
    """Return a placeholder containing only the span's kind, such as ``<EMAIL>``."""
    return F.format_string("<%s>", F.upper(kind))


def pseudonyms(secret: str, letters: int = 12) -> Mask:
    """Build a mask that produces deterministic pseudonyms such as ``<EMAIL_kfgapbmdohce>``.

    Equal values get the same pseudonym, so entities remain distinguishable. Case is ignored, as are
    spaces, hyphens and parentheses outside email addresses. Each letter encodes four bits of a
    keyed hash; digits are avoided so that a pseudonym is never mistaken for a number.

    Anyone who knows the ``secret`` can test guessed values. It appears in the query plan, so
    Spark's event logs must be protected as carefully as the secret itself.
    """
    if not secret or not 1 <= letters <= 32:
        raise ValueError("pseudonyms need a secret, and from 1 to 32 letters")

    def mask(kind: Column, value: Column) -> Column:
        normalized = F.when(kind == EMAIL.kind, value).otherwise(
            F.translate(value, " -()", "")
        )
        digest = F.sha2(F.concat_ws(":", F.lit(secret), kind, F.lower(normalized)), 256)
        pseudonym = F.translate(
            F.substring(digest, 1, letters), "0123456789", "ghijklmnop"
        )
        return F.format_string("<%s_%s>", F.upper(kind), pseudonym)

    return mask
