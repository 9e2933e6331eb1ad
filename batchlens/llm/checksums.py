"""Column expressions that validate the checksums of candidate identifiers."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def digit_count(value: Column) -> Column:
    return F.length(F.regexp_replace(value, "[^0-9]+", ""))


def passes_luhn(value: Column) -> Column:
    """Check that the digit sum is a multiple of 10 after doubling every second one from the right."""

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _sum_from_right(value, luhn_term) % 10 == 0


def passes_weighted_sum(value: Column, weights: Sequence[int], modulus: int) -> Column:
    """Check that the digit sum, weighted from left to right, is a multiple of ``modulus``."""
    reversed_weights = F.lit(list(reversed(weights)))
    total = _sum_from_right(
        value, lambda digit, position: digit * F.get(reversed_weights, position)
    )
    return total % modulus == 0


def passes_mod_97(value: Column) -> Column:
    """Validate an ISO 7064 mod-97 checksum.

    With the first four characters moved to the end and A-Z mapped to 10-35, the remainder must be 1.
    """
    rotated = F.regexp_replace(value, "^(.{4})(.*)", "$2$1")

    def update_remainder(remainder: Column, character: Column) -> Column:
        shift = F.when(character <= "9", 10).otherwise(100)
        return (remainder * shift + F.conv(character, 36, 10).cast("int")) % 97

    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
            F.lit(0),
            update_remainder,
        )
        == 1
    )


def _sum_from_right(
    value: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0)).cast(
        "array<int>"
    )
    return F.aggregate(F.transform(digits, term_fn), F.lit(0), lambda acc, x: acc + x)
