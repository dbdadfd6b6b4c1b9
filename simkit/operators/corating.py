"""Co-ratings: pairing the rows of each user.

A user with d rows yields on the order of d² co-ratings, so the work of the
whole engine grows with Σ d² rather than with the input. Three choices keep
that step distributed and exact:

* **Counted rows.** Rows are first collapsed to ``(user_id, item_id, rating, m)``
  where ``m`` counts identical rows. A pair of such groups stands for
  ``m_p · m_q`` co-ratings (``m·(m−1)`` for a group with itself under the
  positional pairing), so repeats are kept exactly and no row id is needed.
* **Blocked self-join.** A user with more than ``block_rows`` groups is split
  into ``B = ceil(groups / block_rows)`` blocks by a hash of the group. Each
  block pair ``(i, j)`` of that user becomes its own join key, so one heavy
  user becomes B² (or B(B+1)/2) tasks of at most ``block_rows²`` pairs each
  instead of one straggler. Light users have one block and are not copied.
  Adaptive skew handling cannot do this: it sizes partitions by join input,
  and a small input that explodes looks harmless to it.
* **Half the pairs, then mirror.** Moments of (b, a) are those of (a, b) with
  x and y swapped, so the moment path emits each unordered pair once and
  mirrors after aggregation, halving the work.
* **Pairs travel as lists.** The moment path gathers each user's groups in one
  sorted list and sends every group to its item's task once, with the rest of
  the list behind it. All co-ratings of a pair meet there and are summed without
  a further shuffle. A catalog much larger than a history has few repeated pairs
  in any one task, so partial sums would be many and far larger than the lists.
* **A fixed width.** Rows are hash-partitioned into
  ``spark.sql.shuffle.partitions`` parts, which adaptive execution never
  coalesces: it would size them by their input, which says nothing about the
  quadratic output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

DISTINCT_ITEMS = "distinct_items"
POSITIONAL = "positional"
ALL_ROWS = "all_rows"

DEFAULT_BLOCK_ROWS = 2048

# Physical strategy of the user self-join. Its inputs grow with the data, so
# it is a shuffle join on (user_id, bi, bj) by default; sort-merge spills
# gracefully and the blocking bounds the rows any one key brings to a task.
DEFAULT_JOIN_HINT = "merge"

MOMENT_COLUMNS = ["n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy"]


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Rows usable for pairing: user, item and rating all present, repeats kept."""
    return ratings.select("user_id", "item_id", "rating").where(
        F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("rating").isNotNull()
    )


def rating_groups(ratings: DataFrame) -> DataFrame:
    """Identical (user, item, rating) rows counted: ``user_id, item_id, rating, m``.

    A plain aggregation with map-side combine, so a user holding a large
    share of all rows is pre-aggregated before it is shuffled.
    """
    return clean_ratings(ratings).groupBy("user_id", "item_id", "rating").agg(F.count(F.lit(1)).alias("m"))


def blocked_groups(groups: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Add ``nb`` (blocks of the user) and ``blk`` (this group's block).

    Only users with more than ``block_rows`` groups get more than one block.
    The per-user group counts are pre-aggregated; the heavy-user table holds
    at most one row per ``block_rows`` groups, and adaptive execution turns
    the join into a broadcast only when its measured size allows.
    """
    heavy = (
        groups.groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("g"))
        .where(F.col("g") > block_rows)
        .select("user_id", F.ceil(F.col("g") / F.lit(block_rows)).cast("int").alias("nb"))
    )
    with_nb = groups.join(heavy, "user_id", "left").withColumn("nb", F.coalesce(F.col("nb"), F.lit(1)))
    blk = F.pmod(F.xxhash64("item_id", "rating"), F.col("nb").cast("long")).cast("int")
    return with_nb.withColumn("blk", blk)


def _sides(blocked: DataFrame, half: bool) -> tuple[DataFrame, DataFrame]:
    """Left and right join inputs keyed by (user_id, bi, bj).

    A left group in block i is copied to every (i, j); a right group in
    block j to every (i, j). With ``half`` only block pairs i <= j exist.
    """
    nb1 = F.col("nb") - 1
    has_old = "m0" in blocked.columns
    old_a = [F.col("m0").alias("ma0")] if has_old else []
    old_b = [F.col("m0").alias("mb0")] if has_old else []
    left_j = F.sequence(F.col("blk"), nb1) if half else F.sequence(F.lit(0), nb1)
    right_i = F.sequence(F.lit(0), F.col("blk")) if half else F.sequence(F.lit(0), nb1)
    left = blocked.select(
        "user_id",
        F.col("blk").alias("bi"),
        F.explode(left_j).alias("bj"),
        F.col("item_id").alias("ia"),
        F.col("rating").alias("xa"),
        F.col("m").alias("ma"),
        *old_a,
    )
    right = blocked.select(
        "user_id",
        F.explode(right_i).alias("bi"),
        F.col("blk").alias("bj"),
        F.col("item_id").alias("ib"),
        F.col("rating").alias("xb"),
        F.col("m").alias("mb"),
        *old_b,
    )
    return left, right


def join_width(spark) -> int:
    try:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    except (TypeError, ValueError):
        return spark.sparkContext.defaultParallelism


def group_pairs(
    groups: DataFrame,
    half: bool,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    join_hint: str | None = None,
    single_rows: bool = False,
) -> DataFrame:
    """Pairs of counted groups of one user: ``user_id, bi, bj, ia, xa, ma, ib, xb, mb``.

    Without ``half`` every ordered pair of groups (a group with itself
    included) appears once. With ``half`` the block pairs i > j are skipped;
    callers then select one orientation from the diagonal blocks. With
    ``single_rows`` each of a first group's ``ma`` rows has its own pair.
    """
    left, right = _sides(blocked_groups(groups, block_rows), half)
    hint = join_hint or DEFAULT_JOIN_HINT
    if hint in ("merge", "shuffle_hash"):
        # Fix the join's width explicitly: adaptive execution would coalesce
        # partitions by their input size, but this join's output grows with
        # the square of it, so a few megabytes of input can mean millions
        # of pairs. A repartition with an explicit count is never coalesced,
        # and both sides share it, so the join adds no further exchange.
        width = join_width(groups.sparkSession)
        left = left.repartition(width, "user_id", "bi", "bj")
        right = right.repartition(width, "user_id", "bi", "bj")
    if single_rows:
        left = left.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("ma")))).drop("copy")
    if hint != "auto":
        right = right.hint(hint)
    return left.join(right, ["user_id", "bi", "bj"], "inner")


def _partners(mode: str) -> Column:
    """How many rows of the second group each row of the first one meets."""
    same_group = (F.col("ia") == F.col("ib")) & (F.col("xa") == F.col("xb"))
    if mode == POSITIONAL:
        return F.when(same_group, F.col("mb") - 1).otherwise(F.col("mb"))
    return F.col("mb")


def co_ratings(
    ratings: DataFrame,
    pairing: str = DISTINCT_ITEMS,
    keep_user: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    join_hint: str | None = None,
) -> DataFrame:
    """One row per co-rating: ``[user_id,] item_a, rating_a, item_b, rating_b``.

    ``pairing``:

    * ``distinct_items``: every ordered pair of a user's rows whose items differ.
    * ``positional``: every ordered pair of two different rows of a user,
      whatever their items, so two rows of one item give (a, a) co-ratings.
    * ``all_rows``: the plain self-join on user, a row with itself included
      (d² rows for a user with d rows).

    Rows with a null user, item or rating are ignored; repeats count each time.
    ``join_hint`` overrides the physical join (see ``DEFAULT_JOIN_HINT``).
    """
    # The first group's repeats are expanded before the join and the second's
    # after it: one step that made all m_a * m_b copies would hold them in memory.
    pairs = group_pairs(rating_groups(ratings), False, block_rows, join_hint, single_rows=True)
    if pairing == DISTINCT_ITEMS:
        pairs = pairs.where(F.col("ia") != F.col("ib"))
    elif pairing not in (POSITIONAL, ALL_ROWS):
        raise ValueError(f"unknown pairing {pairing!r}")
    partners = _partners(pairing)
    return pairs.where(partners > 0).select(
        *(["user_id"] if keep_user else []),
        F.col("ia").alias("item_a"),
        F.col("ib").alias("item_b"),
        F.col("xa").alias("rating_a"),
        F.col("xb").alias("rating_b"),
        F.explode(F.sequence(F.lit(1), partners)).alias("copy"),
    ).drop("copy")


def canonical_co_ratings(
    ratings: DataFrame, pairing: str = DISTINCT_ITEMS, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Weighted co-ratings in one orientation: ``a, b, w, x, y`` with a <= b.

    For a < b the row stands for w co-ratings (a, b, x, y) and, by symmetry,
    w co-ratings (b, a, y, x). Rows with a = b (positional pairing only) stand
    for themselves. Only the moment path uses this form.
    """
    return canonical_from_groups(clean_ratings(ratings).withColumn("m", F.lit(1)), pairing, block_rows)


def _user_lists(groups: DataFrame, block_rows: int) -> DataFrame:
    """Each user's groups, sorted by item and rating, as lists ``item, rating, m[, m0]`` of equal length.

    The groups from ``start`` on, ``block_rows`` at most, are to be paired with
    all behind them. A longer list is copied for each such block.
    """
    counts = [c for c in ("m", "m0") if c in groups.columns]
    width = join_width(groups.sparkSession)
    lists = (
        groups.repartition(width, "user_id")
        .groupBy("user_id", "item_id", "rating").agg(*[F.sum(c).alias(c) for c in counts])
        .groupBy("user_id").agg(F.collect_list(F.struct("item_id", "rating", *counts)).alias("g"))
    )
    if "m0" in counts:  # users without new rows add nothing
        lists = lists.where(F.exists("g", lambda e: e["m"] != e["m0"]))
    starts = F.sequence(F.lit(0), F.size("g") - 1, F.lit(block_rows))
    return lists.select("user_id", F.sort_array("g").alias("g"), F.explode(starts).alias("start")).select(
        "user_id", "start", F.col("g.item_id").alias("item"), F.col("g.rating").alias("rating"), *[F.col(f"g.{c}").alias(c) for c in counts]
    )


def _packed(lists: DataFrame) -> tuple[list[Column], dict[str, Column]]:
    """Smaller forms of the lists to shuffle, and how an entry's values follow from them.

    Ids that fit take four bytes; ratings in half steps and counts below 128 take one.
    A list with any other value stays as it is, and counts that are all 1 are left out. Each
    field of a rating that is a struct is a list of its own.
    """
    packed, values = [], {}
    for column in lists.drop("user_id", "start").schema:
        kind = column.dataType.elementType
        fields = kind.fields if isinstance(kind, StructType) else [None]
        entry = {}
        for field in fields:
            path, name, of = (column.name, column.name, kind) if field is None else (
                f"{column.name}.{field.name}", f"{column.name}_{field.name}", field.dataType)
            whole, value = F.lit(True), F.col(f"all_{name}")
            if column.name == "item" and of == LongType():
                fits = (F.array_min(path) >= -(2**31)) & (F.array_max(path) < 2**31)
                packed.append(F.when(fits, F.col(path).cast("array<int>")).alias(f"small_{name}"))
                whole, value = ~fits, F.coalesce(F.col(f"small_{name}").cast("long"), value)
            elif column.name == "rating" and of == DoubleType():
                halves = F.forall(path, lambda r: (F.abs(r) <= 60) & (r * 2 == F.floor(r * 2)))
                packed.append(F.when(halves, F.transform(path, lambda r: (r * 2).cast("tinyint"))).alias(f"small_{name}"))
                whole, value = ~halves, F.coalesce(F.col(f"small_{name}") / F.lit(2.0), value)
            elif column.name in ("m", "m0"):
                ones, few = (F.array_min(path) == 1) & (F.array_max(path) == 1), F.array_max(path) < 128
                packed.append(F.when(~ones & few, F.col(path).cast("array<tinyint>")).alias(f"small_{name}"))
                whole, value = ~few, F.coalesce(F.col(f"small_{name}").cast("long"), value, F.lit(1))
            packed.append(F.when(whole, F.col(path)).alias(f"all_{name}"))
            entry[field and field.name] = value
        values[column.name] = entry[None] if None in entry else F.struct(*[v.alias(n) for n, v in entry.items()])
    return packed, values


def _sent_to_items(groups: DataFrame, pairing: str, block_rows: int) -> tuple[DataFrame, list[str], dict[str, Column]]:
    """Every group at its item, with the packed list of the groups behind it.

    Rows ``a, x, own_m[, own_m0]`` lie by ``a``. Also returned are the names of the packed
    columns, and how the values of an entry follow from them.
    """
    lists = _user_lists(groups, block_rows)
    counts = [c for c in ("m", "m0") if c in lists.columns]
    packed, values = _packed(lists)
    names = lists.select(*packed).columns
    width = join_width(groups.sparkSession)
    # Small lists are dealt out by user and block, so a long history is spread over many tasks.
    end = F.least(F.size("item"), F.col("start") + block_rows) - 1
    dealt = lists.select("user_id", "start", end.alias("end"), F.size("item").alias("size"), *packed).repartition(width, "user_id", "start")
    at = F.col("at")
    # Positional pairing also meets the group itself, for its repeats.
    first = at + (1 if pairing == POSITIONAL else 2)
    behind = F.col("size") - first + 1
    each = dealt.select("*", F.explode(F.sequence("start", "end")).alias("at")).where(behind > 0).select(
        *[F.get(c, at).alias(c) for c in names], *[F.slice(c, first, behind).alias(f"{c}_behind") for c in names]
    )
    sent = each.select(
        values["item"].alias("a"), values["rating"].alias("x"), *[values[c].alias(f"own_{c}") for c in counts],
        *[F.col(f"{c}_behind").alias(c) for c in names],
    ).repartition(width, "a")
    return sent, names, values


def groups_by_item(ratings: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS, piece: int = 1000) -> DataFrame:
    """Each group of a user at its item, with the user's groups behind it as lists: ``a, x, own_m, b, y, m``.

    All rows of an item lie in one partition, one after another. A list of more than
    ``piece`` groups takes several rows. ``m`` is null if all its counts are 1. Other
    groups of the same item may stand in the lists.
    """
    groups = clean_ratings(ratings).withColumn("m", F.lit(1).cast("long"))
    sent, names, _ = _sent_to_items(groups, DISTINCT_ITEMS, block_rows)
    length = F.greatest(*[F.size(F.coalesce(c, F.array())) for c in names], F.lit(0))
    pieces = sent.sortWithinPartitions("a").withColumn("from", F.explode(F.sequence(F.lit(1), length, F.lit(piece))))
    small = {
        "item": F.col("small_item").cast("array<bigint>"), "m": F.col("small_m").cast("array<bigint>"),
        "rating": F.transform("small_rating", lambda r: r / F.lit(2.0)),
    }

    def plain(name: str) -> Column:
        whole = F.col(f"all_{name}")
        return F.coalesce(small[name], whole) if f"small_{name}" in names else whole

    cut = pieces.select("a", "x", "own_m", *[F.slice(c, F.col("from"), F.lit(piece)).alias(c) for c in names])
    return cut.select("a", "x", "own_m", plain("item").alias("b"), plain("rating").alias("y"), plain("m").alias("m"))


def canonical_from_groups(
    groups: DataFrame, pairing: str = DISTINCT_ITEMS, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """``canonical_co_ratings`` over counted rows ``user_id, item_id, rating, m[, m0]``.

    Equal rows are added up. With an ``m0`` column (the multiplicity a group had
    before new rows arrived) each pair's weight is ``m_p·m_q − m0_p·m0_q``: exactly
    the co-ratings the new rows add, both with earlier rows and among themselves.
    Only distinct-item pairing supports ``m0``. All rows of an item ``a`` lie in
    one partition, so grouping by ``a, b`` shuffles nothing.
    """
    if pairing not in (DISTINCT_ITEMS, POSITIONAL):
        raise ValueError(f"unknown pairing {pairing!r}")
    if "m0" in groups.columns and pairing != DISTINCT_ITEMS:
        raise ValueError("incremental pairing supports distinct_items only")
    sent, names, values = _sent_to_items(groups, pairing, block_rows)
    counts = [c for c in ("m", "m0") if f"own_{c}" in sent.columns]
    entries = F.arrays_zip(*[F.coalesce(c, F.array()).alias(c) for c in names])
    met = sent.select("a", "x", *[f"own_{c}" for c in counts], F.inline(entries))
    weight = F.col("own_m") * values["m"]
    if "m0" in counts:
        weight = weight - F.col("own_m0") * values["m0"]
    pairs = met.select("a", values["item"].alias("b"), weight.alias("w"), "x", values["rating"].alias("y"), "own_m")
    if pairing == DISTINCT_ITEMS:
        return pairs.where((F.col("a") != F.col("b")) & (F.col("w") != 0)).drop("own_m")
    # A group with itself gives m(m-1) co-ratings of (x, x). Two different groups
    # of one item give co-ratings (a, a) in both orientations.
    same_item, itself = F.col("a") == F.col("b"), (F.col("a") == F.col("b")) & (F.col("x") == F.col("y"))
    w = F.when(itself, F.col("own_m") * (F.col("own_m") - 1)).otherwise(F.col("w"))
    one, other = F.struct(w.alias("w"), "x", "y"), F.struct(w.alias("w"), F.col("y").alias("x"), F.col("x").alias("y"))
    ways = F.when(same_item & ~itself, F.array(one, other)).otherwise(F.array(one))
    return pairs.select("a", "b", F.inline(ways)).where(F.col("w") != 0)


def single_moments(weighted: DataFrame) -> DataFrame:
    """What each weighted co-rating ``a, b, w, x, y`` adds to the moments of its pair."""
    w = F.col("w").cast("double")
    x, y = F.col("x"), F.col("y")
    return weighted.select(
        "a", "b", F.col("w").alias("n"),
        (w * x).alias("sum_x"), (w * y).alias("sum_y"),
        (w * x * x).alias("sum_xx"), (w * y * y).alias("sum_yy"), (w * x * y).alias("sum_xy"),
    )


def moments_of(weighted: DataFrame) -> DataFrame:
    """Sum weighted co-ratings ``a, b, w, x, y`` into pair moments keyed by (a, b)."""
    return single_moments(weighted).groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in MOMENT_COLUMNS])


def mirror_moments(half: DataFrame) -> DataFrame:
    """Expand one-orientation moments (a <= b) into both ordered pairs.

    Rows with a = b are already complete and are kept once.
    """
    fwd = F.struct(
        F.col("a").alias("item_a"), F.col("b").alias("item_b"), F.col("n"),
        F.col("sum_x"), F.col("sum_y"), F.col("sum_xx"), F.col("sum_yy"), F.col("sum_xy"),
    )
    back = F.struct(
        F.col("b").alias("item_a"), F.col("a").alias("item_b"), F.col("n"),
        F.col("sum_y").alias("sum_x"), F.col("sum_x").alias("sum_y"),
        F.col("sum_yy").alias("sum_xx"), F.col("sum_xx").alias("sum_yy"), F.col("sum_xy"),
    )
    both = F.when(F.col("a") < F.col("b"), F.array(fwd, back)).otherwise(F.array(fwd))
    return half.select(F.inline(both))


def merge_moments(stored: DataFrame, half: DataFrame) -> DataFrame:
    """Add stored moments of ordered pairs to fresh ones in one orientation; the sums per ordered pair.

    ``half`` lies by its item ``a`` already, as :func:`canonical_from_groups` leaves it.
    Stored rows join it there, so no fresh sum is shuffled. A stored pair (b, a) is
    kept apart from (a, b), as the two may differ.
    """
    swapped = {"sum_x": "sum_y", "sum_y": "sum_x", "sum_xx": "sum_yy", "sum_yy": "sum_xx"}
    forward = F.col("item_a") <= F.col("item_b")
    old = stored.select(
        F.least("item_a", "item_b").alias("a"), F.greatest("item_a", "item_b").alias("b"),
        *[F.when(forward, F.col(c)).alias(c) for c in MOMENT_COLUMNS],
        *[F.when(~forward, F.col(c)).alias(f"back_{c}") for c in MOMENT_COLUMNS],
    ).repartition(join_width(stored.sparkSession), "a")
    new = half.select("a", "b", *MOMENT_COLUMNS, *[F.col(swapped.get(c, c)).alias(f"back_{c}") for c in MOMENT_COLUMNS])
    sums = new.unionByName(old).groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for name in MOMENT_COLUMNS for c in (name, f"back_{name}")]
    )
    there = F.struct(F.col("a").alias("item_a"), F.col("b").alias("item_b"), *MOMENT_COLUMNS)
    back = F.struct(F.col("b").alias("item_a"), F.col("a").alias("item_b"), *[F.col(f"back_{c}").alias(c) for c in MOMENT_COLUMNS])
    return sums.select(F.inline(F.array(there, back))).where("n is not null")


def pair_moments(
    ratings: DataFrame,
    pairing: str = DISTINCT_ITEMS,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    min_support: int | None = None,
) -> DataFrame:
    """Per ordered item pair: ``item_a, item_b, n, sum_x, sum_y, sum_xx, sum_yy, sum_xy``.

    n counts co-ratings (row pairs), not users. With ``min_support`` only
    pairs with at least that many co-ratings are kept; the filter runs on
    the one-orientation moments, before they are mirrored.
    """
    half = moments_of(canonical_co_ratings(ratings, pairing, block_rows))
    if min_support is not None:
        half = half.where(F.col("n") >= F.lit(min_support))
    return mirror_moments(half)


def moments_with_item(ratings: DataFrame, item_id, min_support: int | None = None) -> DataFrame:
    """Moments of the pairs (item_id, b) only, by a star join instead of the full self-join.

    The item's counted rows are joined on user with the same users' rows of
    other items, so the work is linear in the ratings rather than quadratic
    in history length. Per user the join meets at most the item's distinct
    ratings times the user's distinct (item, rating) groups, both bounded by
    the catalog, so even a user holding a large share of all rows stays small.
    ``item_id`` may be of any type that the ratings use, text included.
    """
    groups = rating_groups(ratings)
    id_type = groups.schema["item_id"].dataType
    anchor = groups.where(F.col("item_id") == F.lit(item_id)).select(
        "user_id", F.col("rating").alias("x"), F.col("m").alias("ma")
    )
    others = groups.where(F.col("item_id") != F.lit(item_id)).select(
        "user_id", F.col("item_id").alias("b"), F.col("rating").alias("y"), F.col("m").alias("mb")
    )
    weighted = anchor.join(others, "user_id").select(
        F.lit(item_id).cast(id_type).alias("a"), "b", (F.col("ma") * F.col("mb")).alias("w"), "x", "y"
    )
    moments = moments_of(weighted).withColumnRenamed("a", "item_a").withColumnRenamed("b", "item_b")
    if min_support is not None:
        moments = moments.where(F.col("n") >= F.lit(min_support))
    return moments


def user_histories(ratings: DataFrame) -> DataFrame:
    """Each user's rows as one history: ``user_id, n, history``.

    ``history`` lists every (item_id, rating), repeats kept, ordered by item
    then rating. The list is built from counted groups, so a user's repeated
    rows are combined map-side before the shuffle; a history is one row by
    definition and must fit in a task.
    """
    groups = rating_groups(ratings)
    per_user = groups.groupBy("user_id").agg(
        F.sum("m").alias("n"),
        F.sort_array(F.collect_list(F.struct("item_id", "rating", "m"))).alias("_g"),
    )
    expand = F.flatten(
        F.transform(
            F.col("_g"),
            lambda g: F.array_repeat(
                F.struct(g["item_id"].alias("item_id"), g["rating"].alias("rating")), g["m"].cast("int")
            ),
        )
    )
    return per_user.select("user_id", "n", expand.alias("history"))
