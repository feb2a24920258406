"""Near-duplicate documents: a similarity join on sets of word n-grams.

Two documents are linked if the Jaccard similarity of their n-gram sets reaches a
threshold. MinHash banding finds who may be linked: documents that agree on all
hashes of some band share a bucket. Chains of shared buckets form families. Within
a family every pair is compared on the full sets, in blocks of bounded size.

Documents with the same n-grams are one class throughout: they are joined once and
counted by their number. A class has a number of its own, as a key may have several
texts. No pair of documents is ever written out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from regwatch.llm.batches import kept_columns, map_texts
from regwatch.operators.components import components

WORD = re.compile(r"\w+")
BLOCK = 64  # classes compared with as many others in one task
SIGNATURE = StructType([
    StructField("_set", BinaryType()), StructField("_size", LongType()), StructField("_bands", ArrayType(LongType())),
])
SHINGLES = StructType([StructField("_grams", BinaryType())])


def band_plan(threshold: float, recall: float, most_hashes: int = 256) -> tuple[int, int]:
    """Bands and rows per band that find a pair at the threshold with at least the given probability.

    More rows per band mean fewer pairs met in vain, so the most rows are taken that
    ``most_hashes`` hashes allow.
    """
    if not 0 < threshold < 1 or not 0 < recall < 1:
        raise ValueError("threshold and recall lie between 0 and 1")
    plans = []
    for rows in range(1, most_hashes + 1):
        if threshold**rows < 1e-9:
            break
        bands = math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
        if bands * rows <= most_hashes:
            plans.append((bands, rows))
    if not plans:
        raise ValueError("more hashes are needed for this recall")
    return plans[-1]


def word_codes(words: list[str], known: dict[str, int]) -> np.ndarray:
    """A 64-bit code for each word; ``known`` keeps them and is emptied when it is full."""
    new = {word for word in words if word not in known}
    if new:
        if len(known) + len(new) > 500_000:
            known.clear()
            new = set(words)
        known.update((word, _text_hash(word)) for word in new)
    return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))


def _text_hash(word: str) -> int:
    return xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))


def ngrams(text: str | None, n: int, known: dict[str, int]) -> np.ndarray:
    """The sorted distinct hashes of the text's n-grams of words (lower case, without punctuation).

    A text of fewer than ``n`` words has one n-gram, all of it; a text without words has none.
    """
    words = WORD.findall((text or "").lower())
    if not words:
        return np.zeros(0, np.uint64)
    codes = word_codes(words, known)
    mixed = np.zeros(max(1, len(codes) - n + 1), np.uint64)
    for i in range(min(n, len(codes))):
        mixed = (mixed ^ codes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signatures(n: int, bands: int, rows: int) -> Callable[[], Callable[[list[str | None]], tuple]]:
    """Makes the function from texts to fingerprints of their n-gram sets, set sizes and band hashes."""

    def make() -> Callable[[list[str | None]], tuple]:
        rng = np.random.default_rng(1)
        factors = rng.integers(1 << 32, size=bands * rows, dtype=np.uint32) | np.uint32(1)
        shifts = rng.integers(1 << 32, size=bands * rows, dtype=np.uint32)
        known: dict[str, int] = {}

        def compute(texts: list[str | None]) -> tuple:
            sets = [ngrams(text, n, known) for text in texts]
            sizes = np.array([len(grams) for grams in sets])
            prints = [xxhash.xxh3_128_digest(grams.tobytes()) for grams in sets]
            least = np.zeros((len(texts), bands * rows), np.uint32)
            some = np.flatnonzero(sizes)
            if len(some):
                flat = np.concatenate([sets[i] for i in some])
                folded = (flat >> np.uint64(32)).astype(np.uint32)
                starts = np.cumsum(sizes[some]) - sizes[some]
                for k in range(bands * rows):
                    least[some, k] = np.minimum.reduceat(folded * factors[k] + shifts[k], starts)
            hashed = np.arange(1, bands + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
            for row in range(rows):
                hashed = (hashed ^ least[:, row::rows]) * np.uint64(0x9E3779B97F4A7C15)
                hashed ^= hashed >> np.uint64(31)
            return prints, sizes, list(hashed.view(np.int64))

        return compute

    return make


def _compare(weights: np.ndarray, ids: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the documents it is linked to and the smallest id in its linked group, within one cell.

    ``sides`` tells the two blocks of a cell apart; a pair within one block counts only in the cell of that block alone.
    """
    sizes = np.array([len(grams) for grams in sets])
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = np.bincount(columns) > 1
    use = shared[columns]
    columns, rows = (np.cumsum(shared) - 1)[columns[use]], rows[use]
    order = np.argsort(columns, kind="stable")
    columns, rows = columns[order], rows[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for first in range(0, int(shared.sum()), width):
        part = slice(*np.searchsorted(columns, [first, first + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[rows[part], columns[part] - first] = 1
        common += held @ held.T
    linked = common >= threshold * (sizes[:, None] + sizes - common) - 1e-4
    np.fill_diagonal(linked, False)
    if sides.any():
        linked &= sides[:, None] != sides
    roots = ids.copy()
    while True:
        lower = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            return linked @ weights, roots
        roots = lower


def join_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.995,
    key: str = "doc_id",
    text: str = "text",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Link documents whose sets of word ``n``-grams have a Jaccard similarity of ``threshold`` or more.

    Returns one row per document: ``key``, ``class_id`` (the smallest key among all
    documents it is connected to by links, its own if there is none) and ``n_links``
    (the documents it is itself linked to, copies included). A text without words is
    linked to nothing. ``key`` must be a whole number that isn't null; rows that repeat one
    count as copies or as further texts under that key. ``carry`` names other columns to keep.

    A link at the threshold is found with probability ``recall`` at least, a closer
    one with more. The cost of a family grows with the square of its number of
    different texts, divided into tasks of equal size.
    """
    bands, rows = band_plan(threshold, recall)
    keyed = docs.select(F.col(key).cast("long").alias("_doc"), F.xxhash64(text).alias("_text"), F.col(text).alias("text"), *carry)
    signed = map_texts(keyed, signatures(n, bands, rows), SIGNATURE, carry=["_doc", "_text", *carry]).checkpoint()
    classes = signed.where("_size > 0").groupBy("_set").agg(F.min("_doc").alias("_doc"), F.count("*").alias("_copies"))
    classes = classes.withColumn("_rep", F.monotonically_increasing_id()).checkpoint()

    # who shares a bucket with whom: everyone with the smallest member
    leading = signed.join(classes, ["_doc", "_set"]).select("_rep", "_doc", "_text", "_copies", "_bands").dropDuplicates(["_rep"])
    placed = leading.select("_rep", F.explode("_bands").alias("_bucket"))
    hubs = placed.groupBy("_bucket").agg(F.min("_rep").alias("_hub"), F.max("_rep").alias("_last")).where("_hub < _last")
    met = placed.join(hubs, "_bucket").where("_rep <> _hub").select(F.col("_rep").alias("a"), F.col("_hub").alias("b"))
    families = components(met)

    # every family is cut into blocks, and each pair of blocks is a cell
    members = families.select(F.col("node").alias("_rep"), F.col("root").alias("_family")).join(leading.drop("_bands"), "_rep")
    sizes = members.groupBy("_family").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    members = members.join(sizes, "_family").withColumn("_block", F.pmod(F.xxhash64("_rep"), F.col("_blocks")).cast("int"))
    texts = keyed.join(members, ["_doc", "_text"])

    def make() -> Callable[[list[str | None]], tuple]:
        known: dict[str, int] = {}
        return lambda some: ([ngrams(one, n, known).tobytes() for one in some],)

    sets = map_texts(texts, make, SHINGLES, carry=["_rep", "_copies", "_family", "_block", "_blocks"]).dropDuplicates(["_rep"])
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    cells = sets.select("_rep", "_copies", "_grams", "_family", "_block", other).select(
        "_rep", "_copies", "_grams", "_family", "_block", F.least("_block", "_other").alias("_row"), F.greatest("_block", "_other").alias("_column")
    )

    def compare(cell: pa.Table) -> pa.Table:
        ids, weights, blocks = (cell[name].to_numpy() for name in ("_rep", "_copies", "_block"))
        held = [np.frombuffer(grams, np.uint64) for grams in cell["_grams"].to_pylist()]
        links, roots = _compare(weights, ids, held, (blocks != cell["_row"].to_numpy()).astype(np.int8), threshold)
        return pa.table({"a": ids, "b": roots, "links": pa.array(links, pa.int64())})

    compared = cells.groupBy("_family", "_row", "_column").applyInArrow(compare, "a long, b long, links long").checkpoint()
    linked = components(compared).withColumnRenamed("node", "_rep")
    least = linked.join(classes, "_rep").groupBy("root").agg(F.min("_doc").alias("class_id"))
    counts = compared.groupBy(F.col("a").alias("_rep")).agg(F.sum("links").alias("_links"))
    found = (
        classes.join(linked.join(least, "root").select("_rep", "class_id"), "_rep", "left")
        .join(counts, "_rep", "left")
        .select("_set", F.coalesce("class_id", "_doc").alias("class_id"), (F.coalesce("_links", F.lit(0)) + F.col("_copies") - 1).alias("n_links"))
    )
    return signed.select("_doc", "_set", *carry).join(found, "_set", "left").select(
        F.col("_doc").alias(key), *carry, F.coalesce("class_id", "_doc").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
