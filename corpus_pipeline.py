"""Prepares a corpus for training: toxic texts out, languages found, near duplicates out, the rest packed.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents it keeps,
with all their columns; the last returns the packed pieces. ``run`` writes each
stage's result under the shared folder named by ``spark.checkpoint.dir`` and reads
it again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.llm.language_kernel import UNKNOWN, identify_languages
from regwatch.llm.ngram_join import join_near_duplicates
from regwatch.llm.packing import pack_documents
from regwatch.llm.queries import language_model, toxicity_model
from regwatch.llm.toxicity_network import score_toxicity
from regwatch.session import work_path
from regwatch.sources.tables import read_table


def _as_struct(docs: DataFrame) -> DataFrame:
    """The documents with their columns in ``_doc``, where no operator's columns replace them, and the text beside."""
    return docs.select(F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("_doc"), "text")


def _columns(docs: DataFrame, like: DataFrame) -> list:
    return [F.col("text") if name == "text" else F.col("_doc")[name].alias(name) for name in like.columns]


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity network doesn't hold toxic."""
    scored = score_toxicity(_as_struct(docs), toxicity_model(docs, read_table(spark, tables_dir, "labels")))
    return scored.where("predicted = 0").select(_columns(scored, docs))


def with_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in some language. A missing ``lang`` is filled with the language found.

    Where no document has a language to learn from, those with letters stay as they are.
    """
    model = language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(_as_struct(docs), model).where(F.col("lang_pred") != UNKNOWN)
    filled = found.withColumn("_doc", F.col("_doc").withField("lang", F.coalesce("_doc.lang", "lang_pred")))
    return filled.select(_columns(filled, docs))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id; a missing id comes last.

    Ids may be missing or repeated, so rows are told apart by id and text, and one of equal rows is kept.
    """
    rows = _as_struct(docs).withColumn("_row", F.xxhash64("_doc.doc_id", "text"))
    linked = join_near_duplicates(rows.select("_row", "_doc.doc_id", "text"), key="_row", carry=["doc_id"])
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row"))
    chosen = linked.groupBy("class_id").agg(first.alias("_first")).select("_first._row")
    kept = rows.join(chosen, "_row").dropDuplicates(["_row"])
    return kept.select(_columns(kept, docs))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' tokens in sequences of at most 4,096, one row per piece."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("language", with_language),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
