"""The named jobs: each applies one operator, with production settings, to its
whole table and returns the full result as ``job(spark, folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillage.llm import (decontaminate, embeddings, languages, packing, personal, ranking, repeats, secrets, sharding, simhash,
                         suffix_tree, token_files)
from tillage.llm.shared import read_table, work_folder

#: The vocabulary file within TOKENIZER_DIR, and the id that ends a document.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pieces of documents packed into sequences of 2,048 ids by source mixture."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer_file(), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "source", "window")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Token-id files of all documents, written and read back: one row per document."""
    path = work_folder(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file(), END_ID)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens",
                                                            F.crc32("ids").alias("ids_crc32"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents: 4-word shingles, at most 4 differing bits."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, radius=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings within their label, at cosine 0.93."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"), threshold=0.93)


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from four fifths of the labelled ones;
    ``held_out`` marks the rest, on which accuracy can be measured."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = languages.identify(documents, trains=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, whole or edited."""
    return decontaminate.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of all documents that repeat passages of 50 words or more."""
    return repeats.repeated_spans(read_table(spark, folder, "documents"), min_words=50)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = sharding.shard_documents(read_table(spark, folder, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int"),
                         F.col("slot").cast("bigint"), F.lit(None).cast("int").alias("grown_shard"))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates for secrets in all documents with the verdict on each; values
    are shown by their first four characters and a digest."""
    found = secrets.scan(read_table(spark, folder, "documents"))
    return found.select("doc_id", "word_at", F.left("value", F.lit(4)).alias("begins"),
                        F.sha2("value", 256).alias("value_sha256"), "probability", "is_secret")


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learnt from six sevenths of them;
    ``held_out`` marks the rest."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = suffix_tree.score(read_table(spark, folder, "documents"), trains=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def ranked_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return ranking.ranked_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=20)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: values in standard form by kind with a digest
    of their places, and all spans, as ``kind:start:end``."""
    found = personal.find_personal_data(read_table(spark, folder, "documents"))
    standard = F.filter("spans", lambda s: s["standard"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(standard, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in personal.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(standard), 256).alias("base_sha256"), listed("spans").alias("spans"))
