"""Column expressions for embedding vectors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NON_FINITE_VALUES = "NaN", "Infinity", "-Infinity"


def is_finite(vector: Column | str) -> Column:
    """Check that a vector is non-null and has no null, NaN or infinite elements."""
    # array_contains returns null if there is no match and the array holds a null. Unlike
    # higher-order functions, it supports codegen.
    has_nan, has_pos_inf, has_neg_inf = (
        F.array_contains(vector, F.lit(x).cast("float")) for x in _NON_FINITE_VALUES
    )
    return (has_nan | has_pos_inf | has_neg_inf).eqNullSafe(False)


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each element to ``floor(scale * x)``, or return null if the vector is not finite."""
    return F.when(
        is_finite(vector),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)),
    )
