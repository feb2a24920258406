"""Rules on a document's words and lines, and on lines that many documents of one host share.

A document first has to pass two rules on its own text. Then lines found in too
many different texts of its host (menus, notices, footers) are taken out, and a
document that loses most of its words is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.llm.batches import kept_columns

WHITE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 3
ADDED = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "n_common_words", "kept",
)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space."""
    return F.filter(F.split(F.translate(text, WHITE, " " * len(WHITE)), " "), lambda word: word != "")


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(windows: Column) -> Column:
    """How many words lie in windows that occur twice or more, from the sorted (hash, position) pairs of all windows."""
    hash_at = lambda i: F.get(windows, i)["h"]
    twice = lambda x, i: F.coalesce(hash_at(i - 1) == x["h"], F.lit(False)) | F.coalesce(hash_at(i + 1) == x["h"], F.lit(False))
    return F.sort_array(F.transform(F.filter(windows, twice), lambda x: x["p"]))


def with_text_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of words, symbols, repeated lines and repeated words, and ``base_failed``; a null text counts as empty.

    ``n_dup_lines`` counts lines with a word that equal an earlier line.
    ``n_repeat_words`` counts the words in three-word windows found twice or more,
    each window compared by a 64-bit hash.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    docs = docs.withColumn("_words", words(content))
    hashes = F.transform(
        F.sequence(F.lit(0), F.greatest(F.size("_words") - WINDOW, F.lit(0))),
        lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]),
    )
    docs = docs.withColumns({"n_words": F.size("_words").cast("long"), "_hashes": hashes})
    # only a text in which some window occurs again needs the sorted pairs
    again = F.size(F.array_distinct("_hashes")) < F.size("_hashes")
    pairs = F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("p"))))
    docs = docs.withColumn("_windows", F.when(again, pairs))
    docs = docs.withColumn("_places", repeated_words(F.col("_windows")))
    # a repeated window covers its words up to the start of the next one
    room = lambda p, i: F.least(F.coalesce(F.get("_places", i + 1) - p, F.lit(WINDOW)), F.lit(WINDOW))
    covered = F.aggregate(F.transform("_places", room), F.lit(0), lambda total, n: total + n)
    docs = docs.withColumn("_lines", F.filter(F.split(content, "\n"), lambda line: _without(line, WHITE) > 0))
    docs = docs.withColumns({
        "word_chars": _without(content, WHITE).cast("long"),
        "n_symbols": (F.length(content) - _without(content, SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": F.coalesce(covered, F.lit(0)).cast("long"),
    })
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return docs.withColumn("base_failed", failed).drop("_words", "_hashes", "_windows", "_places", "_lines")


def _host(host: str) -> Column:
    return F.coalesce(F.col(host).cast("string"), F.lit(""))


def _row(key: str, host: str, text: str) -> Column:
    """A document's hash. Keys may be repeated, so its host and text count too."""
    return F.xxhash64(F.col(key), _host(host), F.coalesce(F.col(text), F.lit("")))


def host_lines(docs: DataFrame, key: str, host: str, text: str) -> DataFrame:
    """Every line with a word: its document's hash, host and text hash, its place, its hash within the host, and its words.

    Lines are compared in lower case, with digits as zeros and white space collapsed.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    blanks = WHITE.replace("\n", "")
    plain = F.translate(F.lower(content), "123456789" + blanks, "0" * 9 + " " * len(blanks))
    line_words = F.transform(F.split(plain, "\n"), lambda line: F.filter(F.split(line, " "), lambda word: word != ""))
    return docs.select(
        _row(key, host, text).alias("_row"), _host(host).alias("_host"), F.xxhash64(content).alias("_text"), F.posexplode(line_words).alias("_place", "_words"),
    ).where(F.size("_words") > 0).select(
        "_row", "_host", "_text", "_place", F.xxhash64("_host", "_words").alias("_line"), F.size("_words").alias("_n")
    )


def without_lines(text: Column, lines: str, places: str) -> Column:
    """The text without the lines at ``places``; ``lines`` names the column of its lines."""
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), places)
    return F.when(F.col(places).isNull(), text).otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))


def judge_documents(
    docs: DataFrame,
    key: str = "doc_id",
    host: str = "source",
    text: str = "text",
    min_documents: int = 20,
    host_share: float = 0.05,
    min_left: float = 0.5,
    long_line: int = 8,
) -> DataFrame:
    """Judge every document by the rules on its own text and by its host's common lines.

    A line is common if more than ``min_documents`` different texts of its host hold it;
    copies of a text count once. A line of fewer than ``long_line`` words can recur by
    chance, so more than ``host_share`` of the host's texts must hold it too. A document
    is kept if it passes the text rules and at least ``min_left`` of its words are
    left without common lines. Adds the columns of ``with_text_rules``,
    ``n_common_words`` and ``kept``, replacing input columns of these names, and
    takes the common lines out of the text. A null host counts as the empty host.
    """
    kept = [name for name in kept_columns(docs, ADDED) if name != text]
    lines = host_lines(docs, key, host, text)
    counted = lines.groupBy("_host", "_line", "_n").agg(F.count_distinct("_text").alias("_documents")).where(F.col("_documents") > min_documents)
    hosts = docs.groupBy(_host(host).alias("_host")).agg(
        F.count_distinct(F.xxhash64(F.coalesce(F.col(text), F.lit("")))).alias("_all")
    )
    widespread = (F.col("_n") >= long_line) | (F.col("_documents") > host_share * F.col("_all"))
    common = counted.join(hosts, "_host").where(widespread).select("_line")
    # a row that is there twice has its lines twice, hence the set
    found = lines.select("_row", "_line", "_place", "_n").join(common, "_line")
    removed = found.groupBy("_row").agg(F.collect_set(F.struct("_place", "_n")).alias("_found")).select(
        "_row", F.col("_found._place").alias("_places"), F.aggregate("_found._n", F.lit(0).cast("long"), lambda total, n: total + n).alias("n_common_words")
    )
    carried = docs.select(
        F.struct(*[F.col(f"`{name}`") for name in kept]).alias("_kept"), _row(key, host, text).alias("_row"), F.col(text).alias("_content"),
    )
    judged = with_text_rules(carried, "_content")
    left = F.col("n_words") - F.coalesce("n_common_words", F.lit(0)) >= min_left * F.col("n_words")
    cut = judged.join(removed, "_row", "left").withColumn("_rows", F.when(F.col("_places").isNotNull(), F.split("_content", "\n")))
    return cut.select(
        *[F.col("_kept")[name].alias(name) for name in kept], without_lines(F.col("_content"), "_rows", "_places").alias(text),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce("n_common_words", F.lit(0)).alias("n_common_words"), (~F.col("base_failed") & left).alias("kept"),
    )
