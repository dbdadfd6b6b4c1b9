"""Pearson correlation from pair moments, and its three-decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """r = (nΣxy − ΣxΣy) / (sqrt(nΣx² − (Σx)²) · sqrt(nΣy² − (Σy)²)), 0 when undefined.

    The denominator is the product of two roots, not one root of the product.
    A constant series gives a zero denominator and then correlation 0, so
    ``F.corr`` (which raises or gives NaN there) is not used. Each variance is
    clamped at 0 so that cancellation on fractional ratings cannot give NaN.
    """
    n = n.cast("double")
    num = n * sxy - sx * sy
    var_x = F.greatest(n * sxx - sx * sx, F.lit(0.0))
    var_y = F.greatest(n * syy - sy * sy, F.lit(0.0))
    den = F.sqrt(var_x) * F.sqrt(var_y)
    return F.when(den == 0.0, F.lit(0.0)).otherwise(num / den)


def round3(r: Column) -> Column:
    """Round to three decimals by the exact double value, midpoints to even.

    ``format_number`` with a pattern formats through ``java.text.DecimalFormat``
    (HALF_EVEN on the exact binary value), which is the rounding the
    similarity results are defined by: 0.0625 -> 0.062, 0.1875 -> 0.188.
    ``round`` and ``bround`` both disagree with it on many midpoints.
    Values with |r| <= 0.0005 become 0.0, and adding 0.0 turns -0.0 into 0.0.
    """
    formatted = F.call_function("format_number", r, F.lit("#.###")).cast("double")
    return F.when(F.abs(r) <= F.lit(0.0005), F.lit(0.0)).otherwise(formatted) + F.lit(0.0)
