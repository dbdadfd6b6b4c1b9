"""Ranking neighbours: best neighbour, top-k, full lists and their derived views.

Correlations are compared after rounding; ties go to the smallest neighbour
id, a total order that any id type supports. Top-1 and top-k are windowed
``row_number`` filters, which Spark plans with a partial ``WindowGroupLimit``
before the shuffle, so a popular item does not ship all its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from simkit.operators.corating import clean_ratings, join_width
from simkit.session import ensure_checkpoint_dir


def _ranked(correlations: DataFrame) -> DataFrame:
    order = Window.partitionBy("item_a").orderBy(F.col("corr").desc(), F.col("item_b").asc())
    return correlations.withColumn("rank", F.row_number().over(order))


def best_neighbor(correlations: DataFrame) -> DataFrame:
    """One row per item: ``item_id, neighbor_id, corr`` with the highest rounded corr.

    A negative correlation wins when it is the item's highest.
    """
    return (
        _ranked(correlations)
        .where(F.col("rank") == 1)
        .select(F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), "corr")
    )


def top_k(correlations: DataFrame, k: int = 10) -> DataFrame:
    """The k best neighbours per item: ``item_id, rank, neighbor_id, corr, n``."""
    return (
        _ranked(correlations)
        .where(F.col("rank") <= k)
        .select(
            F.col("item_a").alias("item_id"),
            F.col("rank").cast("int").alias("rank"),
            F.col("item_b").alias("neighbor_id"),
            "corr",
            "n",
        )
    )


def neighbor_lists(correlations: DataFrame) -> DataFrame:
    """Every qualifying neighbour per item: ``item_id, neighbors``.

    ``neighbors`` holds (corr, neighbor_id, n) by corr descending, then id.
    Not truncated and negatives stay, so a list is as long as the item's
    supported pairs, at most the catalog size.
    """
    entry = F.struct(
        (-F.col("corr")).alias("k"), F.col("item_b").alias("neighbor_id"), F.col("corr"), F.col("n")
    )
    lists = correlations.groupBy("item_a").agg(F.sort_array(F.collect_list(entry)).alias("_l"))
    neighbors = F.transform(
        F.col("_l"), lambda e: F.struct(e["corr"].alias("corr"), e["neighbor_id"].alias("neighbor_id"), e["n"].alias("n"))
    )
    return lists.select(F.col("item_a").alias("item_id"), neighbors.alias("neighbors"))


def neighbors_of(correlations: DataFrame, item_id: int) -> DataFrame:
    """All qualifying neighbours of one item: ``item_id, neighbor_id, corr, n``.

    The filter on ``item_a`` sits on the correlations, so only that item's
    pairs are ranked; no neighbour list of any other item is built.
    """
    return correlations.where(F.col("item_a") == F.lit(item_id)).select(
        F.col("item_a").alias("item_id"), F.col("item_b").alias("neighbor_id"), "corr", "n"
    )


def mutual_best(best: DataFrame) -> DataFrame:
    """Unordered pairs {a, b}, a < b, that are each other's best neighbour."""
    a = best.alias("a")
    b = best.select(F.col("item_id").alias("b_item"), F.col("neighbor_id").alias("b_neighbor"))
    return (
        a.join(b, (F.col("a.neighbor_id") == F.col("b_item")) & (F.col("a.item_id") == F.col("b_neighbor")))
        .where(F.col("a.item_id") < F.col("a.neighbor_id"))
        .select(F.col("a.item_id").alias("item_a"), F.col("a.neighbor_id").alias("item_b"), F.col("a.corr"))
    )


def compare_results(left: DataFrame, right: DataFrame, left_tag: str, right_tag: str) -> DataFrame:
    """Full outer join of two best-neighbour results on item, with differing rows only.

    Columns: ``item_id, neighbor_<left>, corr_<left>, neighbor_<right>, corr_<right>``.
    """
    l = left.select("item_id", F.col("neighbor_id").alias(f"neighbor_{left_tag}"), F.col("corr").alias(f"corr_{left_tag}"))
    r = right.select("item_id", F.col("neighbor_id").alias(f"neighbor_{right_tag}"), F.col("corr").alias(f"corr_{right_tag}"))
    same = F.col(f"neighbor_{left_tag}").eqNullSafe(F.col(f"neighbor_{right_tag}")) & F.col(
        f"corr_{left_tag}"
    ).eqNullSafe(F.col(f"corr_{right_tag}"))
    return l.join(r, "item_id", "full_outer").where(~same)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex of an undirected graph with the smallest id of its component.

    ``edges`` has columns ``src, dst``. Each round, every vertex takes the
    smallest label among itself and its neighbours, then follows its label
    one hop (pointer jumping), which shortens long chains quickly. Labels only
    fall, so the rounds end, and they end only when no label changes. Every
    round's labels are checkpointed to the shared checkpoint folder, so the
    lineage stays short and a lost executor costs one round at most. Output:
    ``item_id, cluster_id``.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = und.where(F.col("src") != F.col("dst")).distinct().checkpoint()
    labels = und.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("label"))
    labels = labels.withColumnRenamed("src", "v").checkpoint()
    while True:
        spread = (
            und.join(labels.withColumnRenamed("v", "dst"), "dst")
            .groupBy("src")
            .agg(F.min("label").alias("nl"))
            .withColumnRenamed("src", "v")
        )
        step = labels.join(spread, "v", "left").select(
            "v",
            F.col("label").alias("prev"),
            F.least(F.col("label"), F.coalesce(F.col("nl"), F.col("label"))).alias("label"),
        )
        # The round keeps each vertex's previous label, so convergence is
        # read from the checkpointed round itself, without another join.
        jumped = (
            step.alias("s")
            .join(step.select(F.col("v").alias("lv"), F.col("label").alias("ll")), F.col("s.label") == F.col("lv"), "left")
            .select(
                F.col("s.v").alias("v"),
                F.col("s.prev").alias("prev"),
                F.least(F.col("s.label"), F.coalesce(F.col("ll"), F.col("s.label"))).alias("label"),
            )
            .checkpoint()
        )
        changed = jumped.where(F.col("label") != F.col("prev")).limit(1).count()
        labels = jumped.select("v", "label")
        if changed == 0:
            return labels.select(F.col("v").alias("item_id"), F.col("label").alias("cluster_id"))


def recommend(ratings: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """The k best unrated items of every user: ``user_id, rank, item_id, score``.

    ``similar`` holds a bounded number of neighbours per item, as ``top_k``
    returns them. Each rating x of item a adds corr * x to every neighbour of a
    with a positive correlation. Ties go to the smallest item id.
    """
    near = F.struct(F.col("neighbor_id").alias("item_id"), F.col("corr"))
    lists = similar.where("corr > 0").groupBy("item_id").agg(F.collect_list(near).alias("near"))
    rated = clean_ratings(ratings).groupBy("user_id", "item_id").agg(F.sum("rating").alias("x"))
    # A rated item travels with the scores, marked, so leaving it out needs no further join.
    itself = F.array(F.struct("item_id", F.lit(0.0).alias("score"), F.lit(True).alias("rated")))
    others = F.transform("near", lambda b: F.struct(
        b["item_id"].alias("item_id"), (b["corr"] * F.col("x")).alias("score"), F.lit(False).alias("rated")
    ))
    # Lists go to the user's task whole, so scores are made and added up there.
    listed = rated.join(lists, "item_id", "left").repartition(join_width(rated.sparkSession), "user_id")
    parts = listed.select(
        "user_id", F.inline(F.when(F.col("near").isNull(), itself).otherwise(F.concat(itself, others)))
    )
    scores = parts.groupBy("user_id", "item_id").agg(F.sum("score").alias("score"), F.max("rated").alias("rated"))
    order = Window.partitionBy("user_id").orderBy(F.round("score", 9).desc(), F.col("item_id").asc())
    ranked = scores.where(~F.col("rated")).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("user_id", "rank", "item_id", "score")
