"""Phrases whose words occur together more often than apart, found by dynamic itemset counting.

The texts are dealt into shards, which are scanned in turn, again and again. The first cycle
counts words. As soon as both parts of a longer phrase, the one without its last word and
the one without its first, have been seen often enough, the phrase is counted too, starting
with the next shard and ending when every shard has been scanned once. So words,
pairs and longer phrases are counted in the same scans, and phrases of rare parts never are.

Which phrases are active is told by a table of fixed size. It has a cell for the
hash of every part and holds the scan after which that part was frequent. Parts
that share a cell can only cause a phrase to be counted in vain, but never in part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regwatch.llm.batches import text_slices
from regwatch.llm.word_windows import STEP, joint_codes, mixed, spans, window_codes
from regwatch.session import remove_work, work_path

SLICE_BYTES = 4_000_000
CELLS = 1 << 24
NEVER = 255
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_OUTSIDE = np.isin(np.arange(256), list(PIECE_ENDS + b" \t"))
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))
# A phrase is the codes of its words, 8 bytes each. Rows of no word hold a language's number of words.
COUNTS = "phrase binary, start int, n long, lang string, word string"


def _keys(columns: list[np.ndarray]) -> pa.Array:
    """Phrases from their words' codes, one column for each word."""
    width = 8 * len(columns)
    data = np.stack(columns, axis=1) if columns else np.zeros((1, 0), np.uint64)
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(data), [None, pa.py_buffer(data.tobytes())]).cast(pa.binary())


def _counted(phrases: pa.Array, start: np.ndarray, n: np.ndarray, lang: str | None = None, words: list[bytes] | None = None) -> pa.RecordBatch:
    size = len(phrases)
    text = pa.array(words, pa.binary()).cast(pa.string()) if words is not None else pa.nulls(size, pa.string())
    langs = pa.array([lang] * size, pa.string())
    return pa.RecordBatch.from_arrays([phrases, pa.array(start, pa.int32()), pa.array(n, pa.int64()), langs, text], names=["phrase", "start", "n", "lang", "word"])


def _count(lang: str, text: bytes, cells: np.ndarray, scan: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Counts of the words, in the first cycle, and of the active phrases of a text in one language."""
    data = np.frombuffer(text, np.uint8)
    starts, ends, codes = spans(data, _OUTSIDE)
    own = spans(np.frombuffer(lang.encode(), np.uint8), np.zeros(256, bool))[2]
    codes = mixed(codes ^ mixed(own + STEP).sum())  # mixed once more, so that a word named like a language isn't taken for it
    if scan <= shards:
        found, first, n = np.unique(codes, return_index=True, return_counts=True)
        yield _counted(_keys([found]), np.zeros(len(found)), n, lang, [text[a:b] for a, b in zip(starts[first], ends[first], strict=True)])
        yield _counted(_keys([]), np.zeros(1), np.array([len(codes)]), lang)
    piece = np.searchsorted(np.flatnonzero(_ENDS[data]), starts)
    for length in range(2, min(longest, len(codes)) + 1):
        parts = cells[window_codes(codes, length - 1) & np.uint64(len(cells) - 1)]
        began = np.maximum(parts[:-1], parts[1:]).astype(np.int64)
        active = np.flatnonzero((began < scan) & (scan <= began + shards) & (piece[: len(began)] == piece[length - 1 :]))
        if len(active):
            _, first, n = np.unique(window_codes(codes, length)[active], return_index=True, return_counts=True)
            at = active[first]
            yield _counted(_keys([codes[at + i] for i in range(length)]), began[at], n)


def _scan(cells, scan: int, shards: int, longest: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", SLICE_BYTES) if batch.num_rows else ():
                for lang in pc.unique(part["lang"]).to_pylist():
                    texts = part.filter(pc.equal(part["lang"], lang))["text"].cast(pa.binary()).to_pylist()
                    yield from _count(lang, b"\n".join(texts).lower(), cells.value, scan, shards, longest)

    return run


def _cells_of(size: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Makes the function from phrases to the cells that they take."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["phrase"]).to_numpy()
            for length in np.unique(lengths):
                phrases = b"".join(batch["phrase"].filter(pa.array(lengths == length)).to_pylist())
                codes = joint_codes(list(np.frombuffer(phrases, np.uint64).reshape(-1, length // 8).T))
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(codes & np.uint64(size - 1)), pa.int32())], names=["cell"])

    return run


def count_phrases(spark: SparkSession, texts: DataFrame, least: int, longest: int, shards: int, cells: int = CELLS) -> DataFrame:
    """Exact counts (``COUNTS``) of all phrases of up to ``longest`` words that occur ``least`` times or more, in ``texts`` (``lang``, ``text``, ``shard``).

    The driver holds ``cells`` bytes and receives at most as many numbers after a scan.
    The texts and the counts so far are kept in the shared work folder.
    """
    if cells & cells - 1 or shards * longest >= NEVER:
        raise ValueError("cells must be a power of two, and shards times longest below 255")
    root = work_path(spark, "phrases")
    texts.write.partitionBy("shard").parquet(f"{root}/texts")
    dealt = spark.read.schema("lang string, text string, shard int").parquet(f"{root}/texts")
    known = np.full(cells, NEVER, np.uint8)
    counts, scan, latest = None, 0, 0
    while scan < latest + shards:
        scan += 1
        held = spark.sparkContext.broadcast(known)
        shard = dealt.where(F.col("shard") == (scan - 1) % shards).select("lang", "text")
        found = shard.mapInArrow(_scan(held, scan, shards, longest), COUNTS)
        found = found if counts is None else found.unionByName(counts)
        keys = ["phrase", "start", "lang", "word"]
        # a phrase that has been counted everywhere and is rare is forgotten
        useful = (F.col("n") >= least) | (F.col("start") + shards > scan) | (F.length("phrase") == 0)
        found.groupBy(*keys).agg(F.sum("n").alias("n")).where(useful).write.parquet(f"{root}/counts-{scan}")
        if counts is not None:
            remove_work(spark, f"{root}/counts-{scan - 1}")
        held.destroy()
        counts = spark.read.parquet(f"{root}/counts-{scan}").select("phrase", "start", "n", "lang", "word")
        parts = counts.where((F.col("n") >= least) & F.length("phrase").between(8, 8 * (longest - 1))).select("phrase")
        taken = parts.mapInArrow(_cells_of(cells), "cell int").distinct().toArrow()["cell"].to_numpy()
        new = taken[known[taken] == NEVER]
        if len(new):
            known[new], latest = scan, scan
    remove_work(spark, f"{root}/texts")
    return counts


def mine_phrases(
    docs: DataFrame,
    least: int = 10,
    longest: int = 3,
    most: int = 2000,
    covered: int = 50,
    shards: int = 2,
    lang: str = "lang",
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """Each language's strongest phrases of 2 to ``longest`` words that occur ``least`` times or more.

    A-Z count as a-z. Words are parted by blanks and tabs; the characters ``PIECE_ENDS`` end a
    piece of text, and phrases lie within one. A phrase of ``a`` occurrences, cut into two parts of ``l`` and
    ``r``, scores floor(1,000,000 * a * a / (l * r)); its lowest cut counts, ties to the shorter first
    part. Phrases inside a longer one that occurs at least ``covered`` percent as often are left out.

    Returns ``lang``, ``rank`` (up to ``most``), ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's words) and
    ``score``. A null language is ``und``; null and empty texts hold no words. Every row of a repeated key counts. Words
    are told apart by 64-bit codes, which two of a million words share with a chance of one in 30 million.
    """
    texts = docs.select(
        F.coalesce(lang, F.lit("und")).alias("lang"), F.col(text).alias("text"), F.pmod(F.xxhash64(key), F.lit(shards)).cast("int").alias("shard")
    ).where("length(text) > 0")
    counts = count_phrases(docs.sparkSession, texts, least, longest, shards).select("phrase", "n", "lang", "word", F.expr("length(phrase) div 8").alias("size"))
    found = counts.where(f"size > 1 and n >= {least}").select("phrase", "size", F.col("n").alias("a"))

    inner = "flatten(transform(sequence(2, size - 1), s -> transform(sequence(0, size - s), at -> substring(phrase, 8 * at + 1, 8 * s))))"
    longer = found.where("size > 2").select(F.expr(f"explode({inner.replace('size', 'int(size)')})").alias("phrase"), F.col("a").alias("_longer"))
    kept = found.join(longer.groupBy("phrase").agg(F.max("_longer").alias("_longer")), "phrase", "left").where(
        F.coalesce(100 * F.col("_longer") < covered * F.col("a"), F.lit(True))
    )

    cuts = kept.select("phrase", "size", "a", F.expr("explode(sequence(1, int(size) - 1))").alias("k"))
    cuts = cuts.withColumns({"_first": F.expr("substring(phrase, 1, 8 * k)"), "_rest": F.expr("substring(phrase, 8 * k + 1)")})
    times = lambda part, name: counts.select(F.col("phrase").alias(part), F.col("n").alias(name))
    exact = lambda name: F.col(name).cast("decimal(15,0)")
    cuts = cuts.join(times("_first", "l"), "_first").join(times("_rest", "r"), "_rest").withColumns(
        {"_above": F.lit(1_000_000).cast("decimal(7,0)") * exact("a") * exact("a"), "_below": exact("l") * exact("r")}
    )
    scored = cuts.groupBy("phrase", "size", "a").agg(F.min(F.struct(F.expr("_above div _below").alias("score"), "k", "l", "r")).alias("_cut"))

    words = counts.where("size = 1").select(F.col("phrase").alias("_word"), "lang", "word")
    texts_of = scored.select("phrase", "a", "_cut", F.expr("posexplode(transform(sequence(0, int(size) - 1), i -> substring(phrase, 8 * i + 1, 8)))").alias("_at", "_word"))
    named = texts_of.join(words, "_word").groupBy("phrase", "a", "_cut", "lang").agg(F.sort_array(F.collect_list(F.struct("_at", "word"))).alias("_words"))
    totals = counts.where("size = 0").select("lang", "n")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = named.select("lang", F.array_join("_words.word", " ").alias("phrase"), "a", "_cut.l", "_cut.r", "_cut.score")
    ranked = ranked.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
