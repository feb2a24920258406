"""Groups of near duplicates by SuperMinHash signatures.

Every shingle of a text carries a random order of the signature's places. In its first
round it bids for the first place of that order, in its second for the next one, and so on.
A place keeps the lowest bid of the earliest round, so no text needs more rounds than it
takes to fill its places. The bids of one shingle are spread over all places, which
makes the share of equal places a closer estimate of similarity than independent hashes give.

Texts that agree on a band of places share a bucket. Each is compared on its full set of
shingles with the first text of its buckets, so a large group of near copies costs one
comparison a text. Only buckets that are then still divided have their other pairs compared, in
blocks. Union-find over the confirmed links gives the groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from regwatch.llm.batches import map_texts
from regwatch.llm.ngram_join import band_plan
from regwatch.llm.word_windows import STEP, WordCodes, mixed, window_codes, words_of
from regwatch.operators.components import components

MOST_PLACES = 256  # places are numbered in one byte
BLOCK = 64  # texts compared with as many others in one task
TILE = 1024  # texts compared with one first text in one run
ROUND = 16_384  # shingles that bid together after the first round
OPEN = np.iinfo(np.uint64).max
SIGNATURE = StructType([
    StructField("_set", BinaryType()), StructField("_size", LongType()), StructField("_bands", ArrayType(LongType())),
])


def shingles(text: str | None, n: int, known: WordCodes) -> np.ndarray:
    """Sorted distinct codes of the text's runs of ``n`` words; fewer words are one run, no words none."""
    codes = known.of(words_of(text))
    return np.unique(window_codes(codes, min(n, len(codes)))) if len(codes) else codes


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """The SuperMinHash signature of each set, one row each; the places of an empty set stay ``OPEN``."""
    sizes = np.array([len(one) for one in sets])
    out = np.full((len(sets), places), OPEN)
    some = np.flatnonzero(sizes)
    if not len(some):
        return out
    flat, owner = np.concatenate([sets[i] for i in some]), np.repeat(some, sizes[some])
    first = _bid(out, flat, owner, 0)[1]
    unfilled = np.flatnonzero((out == OPEN).any(axis=1) & (sizes > 0))
    unfilled = unfilled[np.argsort(sizes[unfilled], kind="stable")]  # texts of like size need like numbers of rounds
    starts = np.cumsum(sizes) - sizes
    chunk = np.cumsum(sizes[unfilled]) // ROUND
    for group in np.split(unfilled, np.flatnonzero(np.diff(chunk)) + 1) if len(unfilled) else ():
        rows = np.concatenate([np.arange(starts[i], starts[i] + sizes[i]) for i in group])
        order = np.tile(np.arange(places, dtype=np.uint8), (len(rows), 1))
        order[np.arange(len(rows)), first[rows]] = 0  # the first round took this place
        codes, owners = flat[rows], owner[rows]
        for turn in range(1, places):
            _bid(out, codes, owners, turn, order)
            waiting = (out[group] == OPEN).any(axis=1)
            if not waiting.any():
                break
            if waiting.sum() < 0.7 * len(group):
                group = group[waiting]
                stay = np.isin(owners, group)
                codes, owners, order = codes[stay], owners[stay], order[stay]
    return out


def _bid(out: np.ndarray, codes: np.ndarray, owner: np.ndarray, turn: int, order: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """One round: every shingle bids for the next place of its own random order."""
    places = out.shape[1]
    drawn = mixed(codes + np.uint64(int(STEP) * (turn + 1) % 2**64))
    at = turn + ((drawn >> np.uint64(32)) * np.uint64(places - turn) >> np.uint64(32)).astype(np.int64)
    place = at
    if order is not None:
        rows = np.arange(len(codes))
        place = order[rows, at].astype(np.int64)
        order[rows, at] = order[:, turn]
    np.minimum.at(out.reshape(-1), owner * places + place, np.uint64(turn) << np.uint64(32) | drawn & np.uint64(0xFFFFFFFF))
    return place, at


def _signed(n: int, bands: int, rows: int) -> Callable[[], Callable[[list[str | None]], tuple]]:
    """Makes the function from texts to digests and sizes of their sets, and the codes of their bands."""

    def make() -> Callable[[list[str | None]], tuple]:
        known = WordCodes()

        def compute(texts: list[str | None]) -> tuple:
            sets = [shingles(text, n, known) for text in texts]
            signed = signatures(sets, bands * rows)
            codes = np.arange(1, bands + 1, dtype=np.uint64) * STEP
            for row in range(rows):
                codes = mixed(codes ^ signed[:, row::rows])
            return [xxhash.xxh3_128_digest(one.tobytes()) for one in sets], [len(one) for one in sets], list(codes.view(np.int64))

        return compute

    return make


def _compare_with_first(percent: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the function that confirms links between texts and the first text of their bucket, which comes before them."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = np.zeros(0, np.uint64)
        for batch in batches:
            found = []
            for a, b, grams in zip(*(batch.column(name).to_pylist() for name in ("a", "b", "_grams")), strict=True):
                own = np.frombuffer(grams, np.uint64)
                if a == b:
                    first = own
                    continue
                common = int((first[np.minimum(np.searchsorted(first, own), len(first) - 1)] == own).sum())
                if 100 * common >= percent * (len(first) + len(own) - common):
                    found.append((a, b))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*found)] or [pa.array([], pa.int64())] * 2, names=["a", "b"])

    return run


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest id that links lead to, after comparing every pair."""
    sizes = np.array([len(one) for one in sets])
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    shared = np.bincount(column) > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    common = np.zeros((len(sets), len(sets)), np.int64)
    width = 1 << 16
    for start in range(0, int(shared.sum()), width):
        part = (column >= start) & (column < start + width)
        held = np.zeros((len(sets), width), bool)
        held[row[part], column[part] - start] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        common += np.stack([np.bitwise_count(bits & one).sum(axis=1, dtype=np.int64) for one in bits])
    linked = 100 * common >= percent * (sizes[:, None] + sizes - common)
    roots = ids
    while True:
        lower = np.minimum(roots, np.where(linked, roots, np.iinfo(np.int64).max).min(axis=1))
        if (lower == roots).all():
            return roots
        roots = lower


def group_near_duplicates(
    docs: DataFrame, percent: int = 85, n: int = 3, recall: float = 0.9999, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Groups of documents whose sets of ``n``-word shingles have ``percent`` of their union in common, directly or through others.

    Returns one row per document: ``key``, ``n_shingles``, ``component_id`` (the smallest key
    of its group) and ``kept``, true for the document of that key. A text without words, or null, is linked
    to nothing. Rows that repeat a key and text are kept or left together; a key with several texts counts with each.
    A null key names a group only if the group has no other, and is kept then.

    A pair at the threshold meets in a bucket with probability ``recall``, a closer one with
    more; links are confirmed on the full sets. Only whole texts are read, and no group is gathered in one task.
    """
    bands, rows = band_plan(percent / 100, recall, MOST_PLACES)
    keyed = docs.select(F.col(key).cast("long").alias("_doc"), F.xxhash64(text).alias("_text"), F.col(text).alias("text"))
    signed = map_texts(keyed, _signed(n, bands, rows), SIGNATURE, carry=["_doc", "_text"]).checkpoint()
    classes = signed.where("_size > 0").groupBy("_set").agg(
        F.min("_doc").alias("_least"), F.min(F.struct("_doc", "_text")).alias("_lead"), F.first("_size").alias("_size"), F.first("_bands").alias("_bands")
    ).withColumn("_rep", F.monotonically_increasing_id()).checkpoint()

    placed = classes.select("_rep", "_size", F.explode("_bands").alias("_bucket"))
    firsts = placed.groupBy("_bucket").agg(F.min(F.struct("_rep", "_size")).alias("_first"), F.max("_rep").alias("_last")).where("_first._rep < _last")
    shared = placed.join(firsts, "_bucket").select("_bucket", "_rep", "_size", F.col("_first._rep").alias("_hub"), F.col("_first._size").alias("_hub_size")).checkpoint()
    alike = F.least("_size", "_hub_size") * 100 >= F.greatest("_size", "_hub_size") * percent  # others can't be linked
    met = shared.where("_rep <> _hub").where(alike).select(F.col("_rep").alias("a"), F.col("_hub").alias("b")).distinct().checkpoint()

    # the full sets of all texts that share a bucket
    leads = classes.join(shared.select("_rep").distinct(), "_rep", "left_semi").select("_rep", "_lead.*")
    chosen = keyed.alias("k").join(leads.alias("l"), F.expr("k._doc <=> l._doc and k._text = l._text")).select("_rep", "text")

    def make() -> Callable[[list[str | None]], tuple]:
        known = WordCodes()
        return lambda texts: ([shingles(one, n, known).tobytes() for one in texts],)

    sets = map_texts(chosen, make, StructType([StructField("_grams", BinaryType())]), carry=["_rep"]).dropDuplicates(["_rep"]).checkpoint()

    # every text against the first of its buckets
    tiles = met.groupBy("b").agg(F.ceil(F.count("*") / TILE).cast("int").alias("_tiles"))
    others = met.join(tiles, "b").select("a", "b", F.pmod(F.xxhash64("a"), "_tiles").cast("int").alias("_tile"))
    leading = tiles.select(F.col("b").alias("a"), "b", F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1)).alias("_tile"))
    compared = others.unionByName(leading).join(sets.withColumnRenamed("_rep", "a"), "a")
    ordered = compared.repartition("b", "_tile").sortWithinPartitions("b", "_tile", F.col("a") != F.col("b")).select("a", "b", "_grams")
    links = ordered.mapInArrow(_compare_with_first(percent), "a long, b long").checkpoint()
    groups = components(links)

    # buckets still divided, apart from their first text
    rooted = shared.where("_rep <> _hub").join(groups.withColumnRenamed("node", "_rep"), "_rep", "left").select("_bucket", "_rep", F.coalesce("root", "_rep").alias("_root"))
    divided = rooted.groupBy("_bucket").agg(F.min("_root").alias("_low"), F.max("_root").alias("_high"), F.min("_rep").alias("b")).where("_low < _high")
    undecided = rooted.join(divided, "_bucket").select(F.col("_rep").alias("a"), "b").checkpoint()
    if not undecided.isEmpty():
        more = _compare_in_blocks(components(undecided), sets, percent)
        groups = components(links.unionByName(more))

    named = classes.join(groups.withColumnRenamed("node", "_rep"), "_rep", "left").select("_set", "_least", F.coalesce("root", "_rep").alias("_root"))
    least = named.groupBy("_root").agg(F.min("_least").alias("_component"))
    found = signed.select("_doc", "_set", "_size").join(named.join(least, "_root").select("_set", "_component"), "_set", "left")
    component = F.when(F.col("_size") > 0, F.col("_component")).otherwise(F.col("_doc"))
    return found.select(
        F.col("_doc").alias(key), F.col("_size").alias("n_shingles"), component.alias("component_id"), F.col("_doc").eqNullSafe(component).alias("kept")
    )


def _compare_in_blocks(families: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (``a``, ``b``) within families, each cut into blocks; every pair of blocks is compared in a task of its own."""
    sizes = families.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("_blocks"))
    dealt = families.join(sizes, "root").withColumn("_block", F.pmod(F.xxhash64("node"), "_blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    cells = dealt.select("root", "node", "_block", other).select(
        "root", "node", F.least("_block", "_other").alias("_row"), F.greatest("_block", "_other").alias("_column")
    ).join(sets.withColumnRenamed("_rep", "node"), "node")

    def compare(cell: pa.Table) -> pa.Table:
        ids = cell["node"].to_numpy()
        return pa.table({"a": ids, "b": linked_groups(ids, [np.frombuffer(one, np.uint64) for one in cell["_grams"].to_pylist()], percent)})

    return cells.groupBy("root", "_row", "_column").applyInArrow(compare, "a long, b long").where("a <> b")
