"""Prepare the documents of a folder for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; `run` writes
it as Parquet and hands it to the next. All but the last return documents.
"""

from pyspark.sql import DataFrame, SparkSession

from paddock.llm import packing, repeats, simhash, toxicity
from paddock.llm.token_ids import tokenizer_file
from paddock.session import fresh_dir


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model of the labelled ones does not call toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has."""
    return repeats.remove_repeats(docs, with_rows=True)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Training sequences of up to 2048 tokens, with their ids."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("simhash near-duplicates", without_near_duplicates),
    ("suffix repeats", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed sequences of all documents that the stages keep."""
    result = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        path = fresh_dir(spark, "stage")
        stage(spark, result, tables_dir).write.parquet(path)
        result = spark.read.parquet(path)
    return result
