"""Allowing or blocking pages by their URL.

Explicit rules come first. A URL that no rule covers is judged by gradient-
boosted trees on lexical features, trained from the URLs that the rules label.
Such a URL is unlike those of any rule, so the trees are first tried on rules that they haven't
seen. They block only from a score that was right there, and not at all if none was.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.llm.batches import kept_columns

LEXICAL = [
    "url_length", "host_length", "path_length", "host_labels", "path_depth", "digit_ratio", "hyphens", "entropy",
    "parameters", "has_fragment",
]
FEATURES = [*LEXICAL, "suffix_share", "suffix_blocked"]
SCORES = (0.7, 0.8, 0.9, 0.95)  # from which blocking is tried
NEVER = 1.01
ROWS_PER_TASK = 20_000  # training passes over the URLs hundreds of times, so a task should have some to read


@dataclass(frozen=True)
class Rule:
    """A verdict for a host with its subdomains and all paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """The trees, the statistics of each host suffix seen in training, and the score from which to block.

    ``suffixes`` has ``suffix``, ``suffix_share`` and ``suffix_blocked``. It and ``trees`` are null if one verdict is all there is.
    """

    trees: GBTClassificationModel | None
    suffixes: DataFrame | None
    prior: float
    block_from: float = SCORES[0]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters in lower case) and path; both empty for a null URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def with_rules(pages: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, and the name and verdict of the longest rule that fits (null if none does)."""
    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.col("host").endswith("." + rule.host)) & F.col("path").startswith(rule.path)
        name, verdict = F.when(fits, rule.name).otherwise(name), F.when(fits, rule.verdict).otherwise(verdict)
    return pages.withColumns({"rule": name, "_ruled": verdict})


def _suffix() -> Column:
    return F.substring_index("host", ".", -1)


def with_lexical_features(pages: DataFrame, url: str = "url") -> DataFrame:
    """Add the lexical features of every URL that ``with_rules`` has split; a null URL counts as empty."""
    text = F.coalesce(F.col(url), F.lit(""))
    length = F.length(text)
    marks = lambda chars: length - F.length(F.translate(text, chars, ""))
    # entropy of the characters: log2(n) - sum(c * log2(c)) / n over the counts c of the distinct ones
    letters = F.split(F.translate(text, "\n", " "), "")
    counts = F.transform(F.array_distinct(letters), lambda x: (length - F.length(F.replace(text, x, F.lit("")))).cast("double"))
    weighted = F.aggregate(counts, F.lit(0.0), lambda total, c: total + F.when(c > 0, c * F.log2(c)).otherwise(0.0))
    query = F.regexp_extract(text, r"(?s)\?([^#]*)", 1)
    values = {
        "url_length": length,
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_labels": F.size(F.split("host", r"\.")),
        "path_depth": F.length("path") - F.length(F.translate("path", "/", "")),
        "digit_ratio": marks("0123456789") / F.greatest(length, F.lit(1)),
        "hyphens": marks("-_"),
        "entropy": F.when(length > 0, F.log2(length.cast("double")) - weighted / length).otherwise(0.0),
        "parameters": F.when(query == "", 0).otherwise(F.size(F.split(query, "[&;]"))),
        "has_fragment": F.contains(text, F.lit("#")).cast("int"),
    }
    return pages.withColumns({name: values[name].cast("double") for name in LEXICAL})


def _ready(pages: DataFrame, suffixes: DataFrame, prior: float) -> DataFrame:
    """Add the statistics of the host's suffix to the lexical features, and all of them as ``features``."""
    joined = pages.withColumn("suffix", _suffix()).join(F.broadcast(suffixes), "suffix", "left").drop("suffix")
    filled = joined.fillna({"suffix_share": 0.0, "suffix_blocked": prior})
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(filled)


def train_url_model(
    pages: DataFrame, rules: list[Rule], url: str = "url", trees: int = 12, folds: int = 5, right: float = 0.9, least: int = 30
) -> UrlModel:
    """Train the trees on every distinct URL that the rules allow or block.

    A host suffix's statistics are its share of these URLs and its smoothed blocked share.

    The score to block from is the lowest of ``SCORES`` at which ``least`` URLs or more were blocked, a
    share ``right`` of them rightly, when the rules are dealt into ``folds`` and each is judged by trees trained on the others.
    """
    labelled = with_rules(pages.select(F.col(url).alias("url")).distinct(), rules).where("_ruled is not null")
    chosen = with_lexical_features(labelled).select("host", "rule", (F.col("_ruled") == "block").cast("double").alias("label"), *LEXICAL)
    chosen = chosen.checkpoint()
    chosen = chosen.coalesce(chosen.count() // ROWS_PER_TASK + 1)
    model = _fit(chosen, trees)
    if model.trees is None:
        return model
    judged = []
    for fold in range(folds):
        own = F.col("rule").isin([rule.name for rule in rules[fold::folds]])
        others = _fit(chosen.where(~own), trees) if rules[fold::folds] else None
        if others and others.trees:
            judged.append(_scored(chosen.where(own), others).select("label", "block_score"))
    if not judged:
        return model
    at = lambda score: F.col("block_score") >= score
    both = [count for score in SCORES for count in (F.count_if(at(score)), F.count_if(at(score) & (F.col("label") == 1)))]
    counts = reduce(DataFrame.union, judged).agg(*both).first()
    proven = [score for score, blocked, rightly in zip(SCORES, counts[::2], counts[1::2], strict=True) if blocked >= least and rightly >= right * blocked]
    return replace(model, block_from=min(proven, default=NEVER))


def _fit(chosen: DataFrame, trees: int) -> UrlModel:
    """The trees trained on labelled URLs with their lexical features."""
    total, blocked = chosen.agg(F.count("*"), F.sum("label")).first()
    if not total or not 0 < blocked < total:
        return UrlModel(None, None, blocked / total if total else 0.0)
    prior = blocked / total
    suffixes = chosen.groupBy(_suffix().alias("suffix")).agg(
        (F.count("*") / total).alias("suffix_share"), ((F.sum("label") + 5 * prior) / (F.count("*") + 5)).alias("suffix_blocked")
    ).checkpoint()
    learner = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=7, checkpointInterval=-1)
    return UrlModel(learner.fit(_ready(chosen, suffixes, prior).select("features", "label")), suffixes, prior)


def _scored(pages: DataFrame, model: UrlModel) -> DataFrame:
    """Add the ``block_score`` of every URL that has its lexical features."""
    if model.trees is None:
        return pages.withColumn("block_score", F.lit(model.prior))
    scored = model.trees.transform(_ready(pages, model.suffixes, model.prior))
    return scored.withColumn("block_score", vector_to_array("probability")[1])


def judge_urls(pages: DataFrame, rules: list[Rule], model: UrlModel, url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to every page, replacing columns of these names.

    The longest rule that fits decides, else the model: ``block`` from the score at which it
    has proven right. A null or empty URL has no rule and is judged by its (empty) features.
    """
    added = ("host", "path", "rule", "verdict", "block_score")
    kept = kept_columns(pages, added)
    # the input's columns travel in a struct, out of the way of the features' names
    carried = F.struct(*[F.col(f"`{name}`") for name in kept]) if kept else F.lit(None)
    judged = with_rules(pages.select(carried.alias("_kept"), F.col(url).alias("_url")), rules, "_url")
    judged = _scored(with_lexical_features(judged, "_url"), model)
    verdict = F.coalesce("_ruled", F.when(F.col("block_score") >= model.block_from, "block").otherwise("allow"))
    return judged.select(
        *[F.col("_kept")[name].alias(name) for name in kept], "host", "path", "rule", verdict.alias("verdict"), "block_score"
    )
