"""Each operator of this subpackage applied to its whole table, as ``query(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regwatch.llm.byte_pairs import encode_documents
from regwatch.llm.compression_quality import CompressionModel, score_quality, train_compression_model
from regwatch.llm.language_kernel import KernelModel, identify_languages, train_language_kernel
from regwatch.llm.line_rules import judge_documents
from regwatch.llm.ngram_join import join_near_duplicates
from regwatch.llm.packing import pack_documents
from regwatch.llm.phrase_mining import mine_phrases
from regwatch.llm.sampling import fold, labelled_texts
from regwatch.llm.shard_tree import assign_shards, shard_tree
from regwatch.llm.super_minhash import group_near_duplicates
from regwatch.llm.top_vectors import top_products
from regwatch.llm.toxicity_network import ToxicityModel, score_toxicity, train_toxicity_network
from regwatch.llm.url_filter import Rule, judge_urls, train_url_model
from regwatch.sources.tables import read_table

URL_RULES = [
    Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"),
]


def language_model(docs: DataFrame, per_language: int = 400) -> KernelModel | None:
    """A language model learned from at most ``per_language`` texts of each language, none of them held out; null without labels."""
    known = docs.where(fold("doc_id", 5) != 0)
    sample = labelled_texts(docs, known, "lang", per_language)
    return train_language_kernel(sample) if sample else None


def toxicity_model(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel | None:
    """A toxicity model learned from at most ``per_label`` texts of each label, none of them held out; null without both labels."""
    known = labels.where(fold("doc_id", 4) != 2)
    sample = labelled_texts(docs, known, "toxic", per_label)
    return train_toxicity_network(sample) if _both(sample) else None


def quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> CompressionModel | None:
    """A quality model learned from at most ``per_label`` texts of each label, none of them held out; null without both labels."""
    sample = labelled_texts(docs, labels.where(fold("doc_id", 5) != 0), "quality", per_label)
    return train_compression_model(sample) if _both(sample) else None


def _both(sample: list[tuple[str, object]]) -> bool:
    return {0, 1} <= {label for _, label in sample}


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")
    return identify_languages(held_out, language_model(docs), carry=["doc_id", "held_out"])


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place on 40 shards in 4 regions of 2 racks, and its shard once a 41st is added."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, shard_tree(), shard_tree(added=1))


def linked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate documents: class and number of links of each."""
    return join_near_duplicates(read_table(spark, tables_dir, "documents"))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by rule or by the model that the rules' URLs train."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, URL_RULES, train_url_model(pages, URL_RULES)).drop("url")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    return encode_documents(read_table(spark, tables_dir, "documents"), carry=["doc_id"])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = docs.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")
    return score_quality(held_out, quality_model(docs, labels), carry=["doc_id", "held_out"])


def ruled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document, whether the rules keep it, and the checksum of its text without common lines."""
    judged = judge_documents(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text"))
    return judged.withColumn("left_crc32", F.crc32(F.coalesce("text", F.lit("")))).drop("source", "text")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = docs.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text")
    return score_toxicity(held_out, toxicity_model(docs, labels), carry=["doc_id", "held_out"])


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 4,096."""
    return pack_documents(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five highest inner products for every fiftieth vector, among all others."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share most of their three-word shingles, and the one of each group to keep."""
    return group_near_duplicates(read_table(spark, tables_dir, "documents"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 strongest phrases of two or three words."""
    return mine_phrases(read_table(spark, tables_dir, "documents"))
