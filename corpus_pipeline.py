"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder of Parquet tables) and returns the documents it
keeps, with the columns it was given; the last one returns the packed pieces.  Stages are
written as Parquet, so a later failure never repeats an earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import mixing, packing, quality_rules, repeated_text, simhash
from hirelake.llm.common import word_count
from hirelake.session import new_output_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; trusted text is what ``labels`` calls good."""
    trusted = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where("quality = 1")
    return quality_rules.judge(docs, trusted).where("kept").select("row.*")


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs, shingle=3, max_bits=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the long passages that others, or they themselves, repeat.  Passages of
    over 50 words count as long; 200 bytes hold 51 short ones."""
    return repeated_text.remove_repeats(docs, length=200)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources meet their target weights."""
    return mixing.repeat_documents(docs, word_count(F.col("text")))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every piece of every document, and where they lie in the training sequences."""
    capacity = packing.Capacity()
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(packing.cut_documents(docs, tokenizer, capacity.tokens), capacity)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_distinct_documents),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the whole ``documents`` table; each result is written and read again."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    out = new_output_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
