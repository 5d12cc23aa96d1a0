"""Reports over whole tables: each function takes (spark, folder of Parquet tables) and
applies one corpus operator to every row of its table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.llm import (mixing, packing, periodic_runs, quality_model, quality_rules, sharding, simhash,
                          token_counts, token_files, vector_codes, vector_search, warc)
from hirelake.llm import repeated_text as repeated
from hirelake.llm.common import byte_length, word_count
from hirelake.session import new_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents the quality rules keep, with the counts behind each verdict."""
    trusted = _table(spark, folder, "labels").where("quality = 1")
    judged = quality_rules.judge(_table(spark, folder, "documents").select("doc_id", "text"), trusted)
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters a mix with sources weighted 1, 2, 3 in turn, in words."""
    docs = _table(spark, folder, "documents")
    mixed = mixing.mix(docs.select("doc_id", "source", "text"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies", "source")


def packed_sequences(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Every document packed into sequences of 2048 tokens."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    capacity = packing.Capacity()
    packed = packing.pack(packing.cut_documents(_table(spark, folder, "documents"), tokenizer,
                                                capacity.tokens), capacity)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document in one of 24 shards of near-equal bytes."""
    placed = sharding.shard_by_bytes(_table(spark, folder, "documents"), 24)
    return placed.select("doc_id", (byte_length(F.col("text")) + 8).alias("size"),
                         F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, from a model of four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    known = _table(spark, folder, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = quality_model.score(docs, quality_model.train(docs, known))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def token_totals(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """How many unigram tokens every document has."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts.count_tokens(_table(spark, folder, "documents"), vocabulary)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth vector, judged against all."""
    rows = _table(spark, folder, "embeddings")
    return vector_search.nearest(rows.where(F.col("vec_id") % 100 == 0), rows, 10)


def web_archive(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Archive every page, read the archive back and list its records."""
    out = new_output_dir(spark, "web-archive", out)
    warc.write_archive(_table(spark, folder, "pages"), out)
    return warc.read_archive(spark, out).select(
        "page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_digest",
        "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document: 3-word shingles, 2 differing bits."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    found = repeated.removal_report(_table(spark, folder, "documents"))
    # A cut may fall inside a character, which then reads as a replacement mark.
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256",
                        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))


def run_report(docs: DataFrame) -> DataFrame:
    """How many runs every document (doc_id, text) has, its longest one, and checksums of all
    runs and of the text with one period left of each."""
    found = periodic_runs.find_runs(docs.select("doc_id", "text")).select("row.doc_id", "runs", "collapsed")
    # Longest first, then the earlier start, then the shorter period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length",
        (-F.col("best.period")).alias("period"),
        F.floor(1000 * F.col("best.length") / -F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def token_files_report(spark: SparkSession, folder: str, tokenizer: str | None = None, out: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, read them back and list every document's place."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    out = new_output_dir(spark, "token-files", out)
    token_files.write_tokens(_table(spark, folder, "documents"), out, tokenizer)
    return token_files.read_documents(spark, out).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def vector_code_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code of 4 bytes and its error, the errors of each label and a checksum of the codebooks."""
    coded, codebooks = vector_codes.compress(_table(spark, folder, "embeddings"))
    errors = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    numbers = ",".join(map(str, codebooks.ravel().tolist()))
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", code.alias("code"), "error", "label_error",
        F.lit(hashlib.sha256(numbers.encode()).hexdigest()).alias("codebooks_sha256"))
