"""Bounded samples of labelled texts for fitting classifiers.

The sample of a label holds its ``per_label`` usable texts of smallest hash, or all if it
has no more. Only keys and hashes are ranked, and of a label with many texts only those
whose hash is low enough to be among them, so its ranking is as short as any other's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fold(key: Column | str, folds: int) -> Column:
    """The fold of a row: crc32 of its key as text, modulo ``folds``; a null key counts as empty text."""
    key = F.col(key) if isinstance(key, str) else key
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit(""))), F.lit(folds))


def labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label: str,
    per_label: int,
    key: str = "doc_id",
    text: str = "text",
    max_chars: int = 20_000,
) -> list[tuple[str, object]]:
    """At most ``per_label`` (text, label) pairs of each label, in a fixed order.

    ``labels`` holds ``key`` and ``label``; rows with a null in either are left
    out, and so are null texts and, to bound the sample's size, texts of more than
    ``max_chars`` characters. Repeated rows count once.
    """
    known = labels.select(F.col(key).alias("_key"), F.col(label).alias("_label")).dropna().distinct()
    texts = docs.where(F.length(text) <= max_chars).select(F.col(key).alias("_key"), F.xxhash64(text).alias("_print"), F.col(text).alias("_text"))
    usable = texts.select("_key", "_print").distinct().join(known, "_key").withColumn("_hash", F.xxhash64("_key", "_print")).checkpoint()
    # hashes are even, so twice the expected share of them holds the smallest ones
    counts = usable.groupBy("_label").agg((F.lit(2.0 * per_label + 100) / F.count("*")).alias("_share"))
    low = usable.join(counts, "_label").where(F.col("_hash") / 2.0**64 + 0.5 <= F.col("_share"))
    first = Window.partitionBy("_label").orderBy("_hash", "_key", "_print")
    picked = low.withColumn("_n", F.row_number().over(first)).where(F.col("_n") <= per_label).select("_key", "_print", "_label")
    # per_label keys of each label at most, hence the broadcast
    rows = (
        texts.join(F.broadcast(picked), ["_key", "_print"])
        .dropDuplicates(["_key", "_print", "_label"])
        .select(F.xxhash64("_key").alias("_order"), "_text", "_label")
        .collect()
    )
    rows.sort(key=lambda row: (row._order, row._text, str(row._label)))
    return [(row._text, row._label) for row in rows]
