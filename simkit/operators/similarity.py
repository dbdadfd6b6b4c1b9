"""Support filtering and Pearson correlation over pair moments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from simkit.functions.correlation import pearson, round3

DEFAULT_MIN_SUPPORT = 10


def _r():
    return pearson(
        F.col("n"), F.col("sum_x"), F.col("sum_y"), F.col("sum_xx"), F.col("sum_yy"), F.col("sum_xy")
    )


def supported(moments: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Pairs with at least ``min_support`` co-ratings (inclusive)."""
    return moments.where(F.col("n") >= F.lit(min_support))


def correlations(
    moments: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT, keep_raw: bool = False
) -> DataFrame:
    """``item_a, item_b, corr, n`` for every pair with n >= ``min_support``.

    ``corr`` is the rounded Pearson correlation; rounding comes before any
    ranking. With ``keep_raw`` the unrounded value is kept as ``r``.
    """
    out = supported(moments, min_support).select(
        "item_a", "item_b", "n", _r().alias("r")
    ).withColumn("corr", round3(F.col("r")))
    cols = ["item_a", "item_b"] + (["r"] if keep_raw else []) + ["corr", "n"]
    return out.select(*cols)


def zero_variance_pairs(moments: DataFrame, min_support: int = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """Supported pairs whose correlation is undefined (one side constant), reported as 0."""
    n = F.col("n").cast("double")
    var_x = n * F.col("sum_xx") - F.col("sum_x") * F.col("sum_x")
    var_y = n * F.col("sum_yy") - F.col("sum_y") * F.col("sum_y")
    return supported(moments, min_support).where((var_x <= 0.0) | (var_y <= 0.0)).select(
        "item_a", "item_b", "n", F.lit(0.0).alias("corr")
    )
