"""Hard negatives for training embeddings: vectors of another label that score almost as high as the right ones.

Scores are exact integer inner products, found by the method of Four Russians. For every
eight dimensions, an anchor has a table of the sums of its components over all 256
subsets of them. A candidate is cut into bit planes, so that each plane holds one byte
for eight dimensions. That byte looks the plane's sum up, and the planes' sums are shifted and added.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regwatch.llm.top_vectors import scaled

BLOCK = 4096
GROUP = 64  # anchors whose tables are read together
NONE = np.iinfo(np.int64).max


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Table[g, byte, a]: the sum of anchor a's components that ``byte`` selects from the g-th eight dimensions."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    table = np.zeros((len(groups), 256, len(anchors)), anchors.dtype)
    for bit in range(8):
        table[:, 1 << bit : 2 << bit] = table[:, : 1 << bit] + groups[:, bit, None]
    return table


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Planes[p, g, v]: bit p of the g-th eight components of vector v as one byte. The last plane holds the signs."""
    planes = int(np.abs(vectors).max(initial=0)).bit_length() + 1
    cut = [np.packbits((vectors >> p & 1).astype(bool).reshape(len(vectors), -1, 8), axis=2, bitorder="little") for p in range(planes)]
    return np.ascontiguousarray(np.stack(cut)[..., 0].transpose(0, 2, 1))


def products(anchors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """The inner product of every anchor (row) and every vector given by its bit planes (column)."""
    most = int(np.abs(anchors).max(initial=0)) * anchors.shape[1] << len(planes)
    table = subset_sums(anchors.astype(np.int32 if most < 1 << 31 else np.int64))
    total = np.zeros((planes.shape[2], len(anchors)), table.dtype)
    looked_up = np.empty_like(total)
    for p in reversed(range(len(planes))):
        total <<= 1
        add = np.subtract if p == len(planes) - 1 else np.add  # the sign plane counts below zero
        for sums, byte in zip(table, planes[p], strict=True):
            add(total, np.take(sums, byte, axis=0, out=looked_up, mode="clip"), out=total)
    return total.T.astype(np.int64)


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers, filled up with zeros to ``width``."""
    rows = column.combine_chunks()
    lengths = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.int64)
    out[np.repeat(np.arange(len(rows)), lengths), np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = rows.flatten().to_numpy()
    return out


def _width(*columns: pa.ChunkedArray) -> int:
    return -(-max(int(np.diff(column.combine_chunks().offsets.to_numpy()).max(initial=0)) for column in columns) // 8) * 8 or 8


def _ranked(scores: np.ndarray, allowed: np.ndarray) -> np.ndarray:
    """Keys of each row's allowed scores in order: the highest score first, ties to the smaller column. ``NONE`` fills the end."""
    width = scores.shape[1]
    return np.sort(np.where(allowed, np.arange(width) - scores * width, NONE), axis=1)


def _unranked(keys: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Score and column of each key."""
    return -(keys // width), keys % width


def _groups(asking: pa.Table, block: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of anchors with their scores over a block, and the block's ids (ascending) and labels."""
    width = _width(asking["v"], block["v"])
    ids, labels = block["id"].to_numpy(), block["label"].to_numpy()
    planes = bit_planes(_matrix(block["v"], width))
    for start in range(0, asking.num_rows, GROUP):
        group = asking.slice(start, GROUP)
        yield group, products(_matrix(group["v"], width), planes), ids, labels


def _meet(anchors: DataFrame, rows: DataFrame, sizes: tuple[int, int], block: int, run, schema: str) -> DataFrame:
    """Every block of anchors with every block of rows, each pair of blocks in a task of its own."""
    across, down = (max(1, math.ceil(size / block)) for size in sizes)
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = anchors.withColumn("_down", dealt(down)).withColumn("_across", every(across))
    right = rows.withColumn("_across", dealt(across)).withColumn("_down", every(down))

    def task(asking: pa.Table, met: pa.Table) -> pa.Table:
        found = run(asking, met.sort_by("id")) if asking.num_rows and met.num_rows else []
        names = [field.split()[0] for field in schema.split(", ")]
        columns = zip(*found, strict=True) if found else ([np.zeros(0, np.int64)] for _ in names)
        return pa.table([np.concatenate(column) for column in columns], names=names)

    return left.groupBy("_across", "_down").cogroup(right.groupBy("_across", "_down")).applyInArrow(task, schema)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    block: int = BLOCK,
) -> DataFrame:
    """For each anchor and each of its best positives, the hardest negatives.

    Components are scaled to whole numbers by ``scaled``. An anchor's positives are the
    ``positives`` rows of its label that score highest with it. A row of another label is a
    negative for a positive if its score is between ``lowest`` and ``highest`` percent of
    the positive's; the ``negatives`` highest are returned, with ``rank`` from 1. Ties go to the smaller key.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and
    ``negative_score``. An anchor without positives, or a positive without negatives, has no row. Rows
    with a null key or label, or for whose vector ``scaled`` is null, take no part. Rows that repeat a key
    count once, with their smallest label and vector. A vector shorter than another counts as filled up with zeros.
    Scores are exact up to 2**50.

    Anchors and rows are dealt into blocks that meet in tasks of bounded size, whatever
    the sizes of the labels. Positives are found first; their scores then bound the negatives.
    """
    rows = vectors.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        scaled(F.col(vector)).alias("v"), F.coalesce(anchors, F.lit(False)).alias("asks"),
    ).dropna(subset=["id", "label", "v"])
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "v", "asks")).alias("_row")).select("id", "_row.*")
    sizes = rows.agg(F.count("*"), F.count_if("asks")).first()
    asked = rows.where("asks").select(*[F.col(name).alias(name) for name in ("id", "label", "v")])  # aliases tell them from the rows they meet

    def same_label(asking: pa.Table, met: pa.Table) -> list[tuple[np.ndarray, ...]]:
        found = []
        for value in np.intersect1d(asking["label"].to_numpy(), met["label"].to_numpy()):
            own = lambda table: table.filter(pc.equal(table["label"], pa.scalar(int(value), pa.int64())))
            for group, scores, ids, _ in _groups(own(asking), own(met)):
                asks = group["id"].to_numpy()
                best = _ranked(scores, ids != asks[:, None])[:, :positives]
                at, place = np.nonzero(best < NONE)
                score, column = _unranked(best[at, place], len(ids))
                found.append((asks[at], ids[column], score))
        return found

    near = _meet(asked, rows.drop("asks"), sizes, block, same_label, "anchor_id long, positive_id long, positive_score long")
    first = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    best = near.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= positives)
    held = best.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_id").alias("near"), F.collect_list("positive_score").alias("worth"))

    def other_label(asking: pa.Table, met: pa.Table) -> list[tuple[np.ndarray, ...]]:
        found = []
        for group, scores, ids, labels in _groups(asking, met):
            asks = group["id"].to_numpy()
            ranked = _ranked(scores, labels != group["label"].to_numpy()[:, None])
            near, worth = (group[name].combine_chunks() for name in ("near", "worth"))
            owner = np.repeat(np.arange(len(asks)), np.diff(near.offsets.to_numpy()))
            near, worth = near.flatten().to_numpy(), worth.flatten().to_numpy()
            first = worth * highest // 100 * -len(ids)  # no key of an allowed score is smaller
            start = np.array([np.searchsorted(ranked[a], key) for a, key in zip(owner, first, strict=True)], np.int64)
            for place in range(negatives):
                at = np.flatnonzero(start + place < len(ids))
                keys = ranked[owner[at], start[at] + place]
                score, column = _unranked(keys, len(ids))
                fits = (keys < NONE) & (score * 100 >= worth[at] * lowest)
                at = at[fits]
                found.append((asks[owner[at]], near[at], ids[column[fits]], worth[at], score[fits]))
        return found

    columns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    hard = _meet(asked.join(held, "id"), rows.drop("asks"), sizes, block, other_label, columns)
    hardest = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return hard.withColumn("rank", F.row_number().over(hardest)).where(F.col("rank") <= negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
