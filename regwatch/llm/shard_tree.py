"""Placing rows on shards by a weighted hash tree of regions, racks and shards.

Each row descends the tree. At every node it draws one number per child from a
hash of its key and the child, divides by the child's weight and goes to the
child with the smallest result, so a child receives rows in proportion to its
weight. When a weight rises, rows move only into that child's subtree; when it
falls, rows only leave it. All other rows stay where they are.

A shard added to a running tree gets a region of its own. It then takes rows
from all other shards and no row moves between those.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.llm.batches import kept_columns

ADDED = ("size", "text_crc32", "law", "shard", "slot", "grown_shard")


@dataclass(frozen=True)
class Leaf:
    """One shard, its place in the tree and its share of the rows."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def shard_tree(regions: int = 4, racks: int = 2, shards: int = 5, added: int = 0) -> list[Leaf]:
    """A tree of equal shards, numbered from 0, and ``added`` later shards, each in a region of its own."""
    first = [
        Leaf(region, rack, (region * racks + rack) * shards + shard)
        for region in range(regions)
        for rack in range(racks)
        for shard in range(shards)
    ]
    return first + [Leaf(regions + i, 0, len(first) + i) for i in range(added)]


def _draw(key: Column, path: list[Column], weights: dict[int, float]) -> Column:
    """The child that a key goes to: the least exponential draw, at a rate of the child's weight."""
    options = []
    for child, weight in sorted(weights.items()):
        bits = F.shiftrightunsigned(F.xxhash64(key, *path, F.lit(child)), 11)
        options.append(F.struct((-F.log((bits + 0.5) / float(1 << 53)) / weight).alias("draw"), F.lit(child).alias("child")))
    return F.array_min(F.array(*options))["child"] if len(options) > 1 else F.lit(next(iter(weights)))


def place(key: Column, leaves: list[Leaf]) -> Column:
    """The shard of a key, found by descending from regions to racks to shards. A null key is a key like any other."""
    live = [leaf for leaf in leaves if leaf.weight > 0]
    if not live:
        raise ValueError("the tree has no shard with a weight")

    def choose(rest: list[Leaf], level: int, path: list[int]) -> Column:
        names = [(leaf.region, leaf.rack, leaf.shard)[level] for leaf in rest]
        weights = {n: sum(x.weight for x, m in zip(rest, names, strict=True) if m == n) for n in dict.fromkeys(names)}
        drawn = _draw(key, [F.lit(step) for step in (level, *path)], weights)
        if level == 2:
            return drawn
        below = {n: [x for x, m in zip(rest, names, strict=True) if m == n] for n in weights}
        found = None
        for name, leaves_below in below.items():
            deeper = choose(leaves_below, level + 1, [*path, name])
            found = F.when(drawn == name, deeper) if found is None else found.when(drawn == name, deeper)
        return found

    return choose(live, 0, [])


def assign_shards(
    docs: DataFrame,
    leaves: list[Leaf],
    grown: list[Leaf],
    key: str = "doc_id",
    text: str = "text",
    buckets: int = 1024,
) -> DataFrame:
    """Put every row on a shard and number the rows of each shard from 0 without gaps.

    Adds ``size`` (UTF-8 bytes of the text plus 16; a null text has none),
    ``text_crc32``, ``law`` (``key``: the key and the tree decide), ``shard``,
    ``slot`` and ``grown_shard`` (the row's shard in the tree ``grown``), replacing
    input columns of these names; the text itself is dropped. Rows are numbered in
    ``buckets`` parts of each shard, whose counts give the parts' offsets, so no
    task holds a whole shard. Repeated keys go to one shard and get slots of their own.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    part = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(buckets)).cast("int")
    kept = [name for name in kept_columns(docs, ADDED) if name != text]
    rows = docs.select(
        *[F.col(f"`{name}`") for name in kept],
        (F.octet_length(content) + 16).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col(key), leaves).alias("shard"),
        place(F.col(key), grown).alias("grown_shard"),
        part.alias("_part"),
    )
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        docs.select(place(F.col(key), leaves).alias("shard"), part.alias("_part"))
        .groupBy("shard", "_part")
        .count()
        .select("shard", "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    )
    within = Window.partitionBy("shard", "_part").orderBy(F.col(key), "text_crc32", "size")
    return (
        rows.withColumn("_row", F.row_number().over(within))
        .join(offsets, ["shard", "_part"])
        .withColumn("slot", F.col("_offset") + F.col("_row") - 1)
        .select(*[F.col(f"`{name}`") for name in kept], *ADDED)
    )
