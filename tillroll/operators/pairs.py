"""Item co-occurrence counts that avoid pairwise expansion of huge groups.

Expanding a group of n items produces n^2/2 rows, so one huge group would dominate the cost, and nearly all of
its pairs would then be filtered out for occurring only once. Expansion of huge groups is therefore avoided. Any
recurring pair is either in a regular group or in the intersection of two huge groups, so huge groups only need
membership checks against those candidate pairs. Counts are exact, and no group is excluded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup
from tillroll.runtime import checkpoint, checkpoint_and_measure

# Tile size: the approximate maximum number of items in one array.
TILE = 128


def recurring_pairs(memberships: DataFrame, tile_size: int = TILE) -> DataFrame:
    """Return item pairs ``a`` < ``b`` that co-occur in two or more ``groups``, given distinct (``group``, ``item``) rows."""
    recurring_items = (
        memberships.groupBy("item").count().filter(F.col("count") > 1).select("item")
    )
    tiles = _build_tiles(
        lookup(memberships, recurring_items, ["item"], "semi"), tile_size
    )
    size_threshold = _huge_group_threshold(tiles, tile_size)
    counts = (
        _count_with_huge_groups(tiles, size_threshold, tile_size)
        if size_threshold
        else _count_by_expanding(tiles)
    )
    return counts.filter(F.col("groups") > 1)


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_size: int = TILE
) -> DataFrame:
    """Perform a many-to-many inner join of distinct rows, for cases where every matching pair is required.

    Hot keys are salted over a 2D grid. Left rows are hashed to grid rows and right rows to grid columns, so
    each cell joins about ``tile_size`` rows from each side and can run in a separate task.
    """
    axes = ("_grid_row", "_grid_column")
    tagged_keys = left.select(*keys, F.lit(axes[0]).alias("axis")).union(
        right.select(*keys, F.lit(axes[1]))
    )
    axis_sizes = (
        F.ceil(F.count_if(F.col("axis") == axis) / tile_size).alias(axis)
        for axis in axes
    )
    grids = checkpoint_and_measure(
        tagged_keys.groupBy(*keys)
        .agg(*axis_sizes)
        .filter(F.col(axes[0]) * F.col(axes[1]) > 1)
    )

    def add_salt(df: DataFrame, hash_axis: str, replicate_axis: str) -> DataFrame:
        with_grid_size = lookup(df, grids, keys).fillna(1, list(axes))
        salted = with_grid_size.withColumn(
            hash_axis, F.pmod(F.xxhash64(*df.columns), F.col(hash_axis))
        )
        return salted.withColumn(
            replicate_axis, F.explode(F.sequence(F.lit(0), F.col(replicate_axis) - 1))
        )

    return (
        add_salt(left, *axes)
        .join(add_salt(right, *reversed(axes)).hint("merge"), [*keys, *axes])
        .drop(*axes)
    )


def _huge_group_threshold(tiles: DataFrame, tile_size: int) -> int | None:
    """Return the minimum size of a huge group, or None if there are no huge groups.

    A group is huge if its size exceeds both ``tile_size`` and the number of groups at least as large.
    Intersecting it with each of those groups is then cheaper than expanding it into pairs.
    """
    # Safe to collect: n distinct group sizes require about n^2/2 input rows, so the result is small.
    size_counts = (
        tiles.filter(F.col("size") > tile_size)
        .groupBy("size")
        .agg(F.count_distinct("group"))
        .collect()
    )
    threshold, num_huge_groups = None, 0
    for size, num_groups in sorted(size_counts, reverse=True):
        num_huge_groups += num_groups
        if size <= num_huge_groups:
            break
        threshold = size
    return threshold


def _count_by_expanding(tiles: DataFrame) -> DataFrame:
    return _pairs(tiles).groupBy("a", "b").agg(F.count("*").alias("groups"))


def _count_with_huge_groups(
    tiles: DataFrame, size_threshold: int, tile_size: int
) -> DataFrame:
    """Count co-occurrences of every pair found in a regular group or in at least two huge groups."""
    is_huge = F.col("size") >= size_threshold
    huge_groups = tiles.filter(is_huge).select(
        "group", F.explode("items").alias("item")
    )
    inverted_index = _build_tiles(
        huge_groups.select(F.col("item").alias("group"), F.col("group").alias("item")),
        tile_size,
    )
    overlaps = _build_tiles(
        _pairs(inverted_index).select(
            F.struct("a", "b").alias("group"), F.col("group").alias("item")
        ),
        tile_size,
    )
    if _count_expanded_rows(overlaps) > _count_expanded_rows(tiles.filter(is_huge)):
        # The huge groups overlap so heavily that most of their pairs recur, so avoiding expansion saves little.
        return _count_by_expanding(tiles)
    # Every pair within an overlap occurs in at least two groups, so it belongs in the result.
    overlap_pairs = _pairs(overlaps).select("a", "b", F.lit(0).alias("groups"))
    candidates = checkpoint(
        _total(_count_by_expanding(tiles.filter(~is_huge)).unionByName(overlap_pairs))
    )

    inverted_index = inverted_index.withColumnRenamed("group", "a")
    probes = lookup(
        candidates, inverted_index.select("a", "tiles").distinct(), ["a"], "inner"
    ).select("a", "b", _explode_tile_ids("tile"))
    matches = lookup(
        probes, inverted_index.select("a", "tile", "items"), ["a", "tile"], "inner"
    )
    groups_with_a = matches.select("a", "b", F.explode("items").alias("group"))
    groups_with_both = lookup(
        groups_with_a,
        huge_groups.withColumnRenamed("item", "b"),
        ["group", "b"],
        "semi",
    )
    return _total(
        candidates.unionByName(
            groups_with_both.select("a", "b", F.lit(1).alias("groups"))
        )
    )


def _build_tiles(memberships: DataFrame, tile_size: int) -> DataFrame:
    """Hash-partition each group's items into ``tiles`` of about ``tile_size`` items each."""
    group_sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
    return checkpoint(
        lookup(memberships, group_sizes, ["group"], "inner")
        .withColumn("tiles", F.ceil(F.col("size") / tile_size))
        .groupBy(
            "group",
            "size",
            "tiles",
            F.pmod(F.xxhash64("item"), F.col("tiles")).alias("tile"),
        )
        .agg(F.collect_list("item").alias("items"))
    )


def _pairs(tiles: DataFrame) -> DataFrame:
    """Generate each group's item pairs from two tiles at a time, to distribute large groups across tasks."""
    items = F.col("items")
    multi_tile = tiles.filter(F.col("tiles") > 1)
    left = multi_tile.select(
        "group",
        F.col("tile").alias("row"),
        _explode_tile_ids("column"),
        items.alias("left"),
    )
    right = multi_tile.select(
        "group",
        _explode_tile_ids("row"),
        F.col("tile").alias("column"),
        items.alias("right"),
    )
    return (
        tiles.filter(F.col("tiles") == 1)
        .select("group", items.alias("left"), items.alias("right"))
        .unionByName(
            left.join(right.hint("merge"), ["group", "row", "column"]).drop(
                "row", "column"
            )
        )
        .withColumn("a", F.explode("left"))
        .withColumn("b", F.explode("right"))
        .filter(F.col("a") < F.col("b"))
        .select("group", "a", "b")
    )


def _count_expanded_rows(tiles: DataFrame) -> float:
    return tiles.agg(F.sum(F.size("items") * (F.col("size") - 1) / 2)).first()[0] or 0.0


def _explode_tile_ids(output_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias(
        output_col
    )


def _total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("a", "b").agg(F.sum("groups").alias("groups"))
