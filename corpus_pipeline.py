"""Turns raw documents into token ids for training, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and works on all documents its predecessor kept;
every result is stored as Parquet and read again, so a later failure costs one stage at most.
Documents without an id or text pass every filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm import contamination, repeated_bytes, simhash, toxicity
from gridcast.llm.jobs import HELD_OUT, encoded_documents
from gridcast.llm.tables import materialise


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, fitted on the ``labels`` table, does not reject."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(f"NOT ({HELD_OUT})")
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each group of near duplicates, once."""
    groups = simhash.near_duplicates(docs, shingle_words=3)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).union(docs.where("doc_id IS NULL"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the 50-byte strings that documents of smaller id have.

    A character that loses some of its bytes goes whole; a null text stays null.
    """
    others = [F.col(f"`{name.replace('`', '``')}`") for name in docs.columns if name not in ("doc_id", "text")]
    document = F.struct(F.col("text").isNotNull().alias("has_text"), F.struct(F.col("doc_id"), *others).alias("columns"))
    cut = repeated_bytes.remove_repeats(docs.select("doc_id", "text", document.alias("document")), carry=["document"], as_text=True)
    values = {name: F.col("document.columns").getField(name) for name in docs.columns if name != "text"}
    values["text"] = F.when(F.col("document.has_text"), F.col("kept"))
    if "n_chars" in values:
        length = F.length("kept").cast(docs.schema["n_chars"].dataType)
        values["n_chars"] = F.when(F.col("n_removed") > 0, length).otherwise(values["n_chars"])
    return cut.select(*[values[name].alias(name) for name in docs.columns])


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table, edited copies included."""
    found = contamination.find_benchmark_copies(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(materialise(found.select("doc_id").distinct(), "contaminated"), "doc_id", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    encoded = encoded_documents(docs)
    return encoded.select("doc_id", "n_tokens", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_strings", cut_repeats),
    ("benchmark_copies", drop_benchmark_copies),
    ("token_ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the ``documents`` table in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), f"corpus_{name}")
    return docs
