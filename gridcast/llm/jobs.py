"""Corpus jobs over landed tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Tokenizer files are read from ``tokenizer_dir``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import (
    byte_bpe,
    contamination,
    content_chunks,
    fill_in_middle,
    repeated_bytes,
    sharding,
    simhash,
    text_repetition,
    token_counts,
    toxicity,
    vectors,
    whitening,
)

PIECE_MODEL, BYTE_RANKS = "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"
CONTEXT_TOKENS = 4096


#: Four fifths of the documents, by a checksum of the id, may teach the toxicity model.
HELD_OUT = "crc32(cast(cast(doc_id AS string) AS binary)) % 5 = 0"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    pieces = token_counts.load_pieces(_tokenizer_file(PIECE_MODEL, tokenizer_dir))
    counts = token_counts.count_tokens(_table(spark, data_dir, "documents"), pieces)
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 uniformly shuffled shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    shards = sharding.shuffle_into_shards(docs, ["doc_id"], n_shards=16)
    return shards.withColumn("grown_shard", F.lit(None).cast("int"))


def document_token_ids(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded bytes of every document."""
    return encoded_documents(_table(spark, data_dir, "documents"), tokenizer_dir).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def encoded_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id``, ``n_tokens``, the token ``ids`` and the bytes ``decoded`` from them."""
    tokens = byte_bpe.load_ranks(_tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return byte_bpe.encode_and_decode(docs, tokens).withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings of equal label at cosine 0.93; one vector of each component is kept."""
    found = vectors.near_vectors(_table(spark, data_dir, "embeddings"), cosine=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document reachable within two bits."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle_words=3)
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents have."""
    found = repeated_bytes.remove_repeats(_table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that earlier documents have."""
    found = content_chunks.remove_repeated_chunks(_table(spark, data_dir, "documents"))
    return found.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from four fifths of the labels.

    The rest, chosen by a checksum of the id, is marked ``held_out`` for measuring accuracy.
    """
    docs = _table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, _table(spark, data_dir, "labels").where(f"NOT ({HELD_OUT})"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item it holds at a similarity of 0.8 or more."""
    return contamination.find_benchmark_copies(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding on the four leading principal components, at unit variance."""
    white = whitening.whiten(_table(spark, data_dir, "embeddings"), k=4)
    return white.withColumn("deviation", F.col("deviation").cast("long"))


def document_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for filling in its middle: form, lengths, digests of output and restored text."""
    gapped = fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"), seed=1, plain_percent=10, spm_percent=20)
    restored = fill_in_middle.restored_text()
    return gapped.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored.cast("binary"), 256).alias("restored_sha256"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated passages per document, and whether it is kept."""
    return text_repetition.judge_repetition(text_repetition.measure_repetition(_table(spark, data_dir, "documents")))
