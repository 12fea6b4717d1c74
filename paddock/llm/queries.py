"""The operators applied to the tables of a folder: functions of (spark, tables_dir)."""

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import (
    embedding_dedup,
    licenses,
    merge_dropout,
    neighbours,
    packing,
    quality,
    repeats,
    resampling,
    search,
    simhash,
    toxicity,
    training_order,
    warc,
)
from paddock.llm.token_ids import tokenizer_file
from paddock.session import fresh_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def license_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.scan_licenses(_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into training sequences of up to 2048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labelled ones."""
    return toxicity.score_toxicity(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def unrepeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of smaller ones."""
    return repeats.remove_repeats(_table(spark, tables_dir, "documents"))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's near-duplicate group within its label."""
    return embedding_dedup.near_duplicate_vectors(_table(spark, tables_dir, "embeddings"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's record, read back from the archives that hold all pages."""
    pages, path = _table(spark, tables_dir, "pages"), fresh_dir(spark, "archives")
    warc.write_archives(pages, path)
    captures = fresh_dir(spark, "captures")
    warc.read_captures(spark, path).write.parquet(captures)
    runs = spark.read.parquet(captures)
    first = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    return warc.merge_captures(runs, runs.count()).select(*first, "url_key", "captured_at", "archive", "position")


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training sequence in its shuffled order, read back from the shards that hold all documents."""
    path = fresh_dir(spark, "shards")
    n = training_order.write_training_order(
        _table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json")
    )
    return training_order.describe_order(training_order.read_training_order(spark, path), n)


def dropout_encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with merges left out at random, and decoded again."""
    model = tokenizer_file("piece_bpe_32k.model")
    return merge_dropout.encode_with_dropout(_table(spark, tables_dir, "documents"), model)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from the labelled ones."""
    return quality.score_quality(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search.rank_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's weight against the benchmark's words, and its rank if it is drawn."""
    return resampling.resample(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
