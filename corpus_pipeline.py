"""From raw documents to packed training sequences.

Each stage applies one operator to all that the stage before it kept and is
written as Parquet before the next one reads it.  Texts without a language are
dropped, one document of each group of near copies stays, documents that hold
benchmark items go, secrets are struck out of texts, and what is left is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm import decontaminate, languages, packing, secrets, simhash
from tillage.llm.jobs import END_ID, tokenizer_file
from tillage.llm.shared import join_small, read_table, stored, with_keys, work_folder


#: Name of the column that tells rows apart, one that no table has.
ROW = "_row_key"


def keyed_rows(docs: DataFrame) -> DataFrame:
    return with_keys(docs, ROW)[0]


def by_key(keyed: DataFrame) -> DataFrame:
    """Texts under their rows' keys, as operators read them."""
    return keyed.select(F.col(ROW).alias("doc_id"), "text")


def without(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """Documents whose key isn't among the ``doc_id`` found."""
    return join_small(keyed, stored(found.select(F.col("doc_id").alias(ROW)).distinct()), [ROW], "left_anti").drop(ROW)


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without any letter, which have no language; fill in ``lang`` where it is null."""
    found = languages.identify(docs, trains=F.lit(True)).where(F.col("text").rlike(r"\p{L}"))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    keyed = keyed_rows(docs)
    groups = simhash.near_duplicates(by_key(keyed), shingle_words=4, radius=4)
    return without(keyed, groups.where("doc_id <> component_id"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    keyed = keyed_rows(docs)
    return without(keyed, decontaminate.contaminated(by_key(keyed), read_table(spark, sf_dir, "benchmark")))


def secret_removal(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep every document, with its secrets struck out."""
    cleaned = secrets.redact(docs, secrets.scan(docs))
    return cleaned.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else cleaned


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 2,048 ids, by source mixture."""
    return packing.pack(docs, tokenizer_file(), END_ID)


STAGES = [
    ("language_id", language_id),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_removal", secret_removal),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; returns the packed pieces."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_folder(spark, "pipeline")
    for name, stage in STAGES:
        path = f"{folder}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
