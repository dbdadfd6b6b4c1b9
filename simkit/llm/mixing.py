"""Mix sources to target weights by capped water-filling.

Each source's target is its share of the wanted size by weight, clamped at a
maximum number of epochs. What clamped sources cannot take is shared among the
others by weight, until no target is above its clamp. Sources sorted by
(clamp / weight) reach their clamps in that order, so running sums over one row
per source give the fixed point of that redistribution directly.

Documents then repeat a whole number of times, and a seeded order of the
source's documents decides which of them fill the fractional repetition that is
left; the document at the edge gives only its first words, so that every source
meets its target. The order is cut into bins: sizes are summed per bin first,
and running sums are taken within a bin only, so a source of any size spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simkit.llm.common import WORD

BINS = 4096


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, max_epochs: float = 2.0
) -> DataFrame:
    """Targets per source. ``sizes`` has one row per source: ``source_key, source_size``.

    Sources in ``source_key`` order take the weights in turn, repeating them.
    Adds ``target``: it never exceeds ``max_epochs * source_size``, and targets
    add up to ``share`` times all sizes where the clamps allow it. One row per
    source passes through a single task.
    """
    by_name = Window.orderBy("source_key")
    picked = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("_turn") + 1)
    everything = Window.partitionBy()
    before = Window.orderBy("_full_at", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    s = (
        sizes.withColumn("_turn", (F.row_number().over(by_name) - 1) % len(weights))
        .withColumn("_weight", picked)
        .withColumn("_clamp", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("_full_at", F.col("_clamp") / F.col("_weight"))
        .withColumn("_wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_weights", F.sum("_weight").over(everything))
        .withColumn("_taken_before", F.coalesce(F.sum("_clamp").over(before), F.lit(0.0)))
        .withColumn("_weight_before", F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
    )
    s = s.withColumn(
        "_clamped",
        F.col("_clamp") * (F.col("_weights") - F.col("_weight_before"))
        <= F.col("_weight") * (F.col("_wanted") - F.col("_taken_before")),
    )
    left = F.col("_wanted") - F.sum(F.when(F.col("_clamped"), F.col("_clamp")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(F.col("_clamped"), 0.0).otherwise(F.col("_weight"))).over(everything)
    s = s.withColumn("_left", left).withColumn("_open", open_weight)
    target = F.when(F.col("_clamped"), F.col("_clamp")).otherwise(
        F.least(F.col("_clamp"), F.col("_left") * F.col("_weight") / F.col("_open"))
    )
    return s.select("source_key", "source_size", target.alias("target"))


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """How many words of each document the mix takes.

    Needs ``doc_id, text, source``; keeps all columns and adds ``size`` (words
    of the text), ``source_size``, ``target`` (of the document's source) and
    ``taken`` (words, repeats counted). Existing columns of those names are
    replaced. A null text has size 0; a null source is a source of its own,
    after all others. Repeated rows count as documents of their own. Equal
    inputs and seeds give equal results. An empty table gives no rows.
    """
    sized = (
        docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"))
        # A leading mark keeps code point order and puts the null source last.
        .withColumn("source_key", F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1")))
        .withColumn("_order", F.xxhash64("doc_id", F.lit(seed)))
        .withColumn("_bin", F.pmod("_order", F.lit(BINS)))
    )
    bins = sized.groupBy("source_key", "_bin").agg(F.sum("size").alias("_bin_size"))
    targets = source_targets(
        bins.groupBy("source_key").agg(F.sum("_bin_size").alias("source_size")), weights, share, max_epochs
    )
    earlier = Window.partitionBy("source_key").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        bins.withColumn("_before_bin", F.coalesce(F.sum("_bin_size").over(earlier), F.lit(0)))
        .join(targets, "source_key")
        .withColumn("_whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
        .withColumn("_rest", F.round(F.col("target") - F.col("_whole") * F.col("source_size")).cast("long"))
        .drop("_bin_size")
    )
    within = (
        Window.partitionBy("source_key", "_bin").orderBy("_order", "doc_id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    before = F.col("_before_bin") + F.coalesce(F.sum("size").over(within), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("_rest") - before))
    clean = sized.drop("source_size", "target", "taken")
    return (
        clean.join(plan, ["source_key", "_bin"])
        .withColumn("taken", (F.col("_whole") * F.col("size") + part).cast("long"))
        .drop("source_key", "_bin", "_order", "_before_bin", "_whole", "_rest")
    )


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixed documents themselves: one row per repetition.

    ``mixed`` comes from :func:`mix` and loses the columns it added. Documents
    of which nothing is taken go; a fractional repetition holds the text's
    first words with the white space between them.
    """
    whole = F.floor(F.col("taken") / F.col("size"))
    part = F.col("taken") - whole * F.col("size")
    # Each piece is a word with the white space that follows it.
    pieces = F.split(F.regexp_replace("text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    text = F.when(F.col("_copy") <= whole, F.col("text")).otherwise(
        F.array_join(F.slice(pieces, F.lit(1), part.cast("int")), "")
    )
    columns = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken")]
    return (
        mixed.where("taken > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
        .withColumn("text", text)
        .select(*columns)
    )
