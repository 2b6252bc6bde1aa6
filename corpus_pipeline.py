"""From raw documents to training sequences.

Each stage takes ``(spark, docs, root)`` and works on what the stage before it
kept.  ``root`` is the folder of the other tables: labels for the quality
classifier, benchmark items for decontamination.  ``run`` writes each stage's
result to the shared checkpoint folder and reads it back for the next one, so a
lost executor repeats one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubtally.config import checkpoint_root
from clubtally.llm import jobs
from clubtally.llm.decontamination import benchmark_hits
from clubtally.llm.near_duplicates import near_duplicate_groups
from clubtally.llm.packing import pack
from clubtally.llm.pseudonyms import pseudonymise
from clubtally.llm.quality_classifier import score_quality
from clubtally.llm.tables import read


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents under a hash of id and text, which tells rows apart that share an id or have none."""
    return docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")


def _without(docs: DataFrame, keys: DataFrame, how: str = "left_anti") -> DataFrame:
    """The rows of ``docs`` whose ``_keyed`` id is not in ``keys`` (or is, for ``left_semi``)."""
    return docs.join(keys.select("doc_id").withColumnRenamed("doc_id", "key_"), F.xxhash64(docs["doc_id"], docs["text"]) == F.col("key_"), how)


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects.

    It learns from all labelled documents that are not held out.
    """
    rows = docs.select(F.struct(*docs.columns).alias("row"), "text")
    scored = score_quality(rows, jobs.fitted_quality(spark, root), "row")
    return scored.where(F.col("score") >= jobs.GOOD_FROM).select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, and one of equal rows."""
    groups = near_duplicate_groups(_keyed(docs)).checkpoint()
    repeated = groups.groupBy("doc_id").count().where("count > 1")
    leaders = _without(docs, groups.where("doc_id != component_id").distinct())
    return _without(leaders, repeated).union(
        _without(leaders, repeated, "left_semi").dropDuplicates(["doc_id", "text"]))


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops the documents that share ten words in a row, or a whole shorter item, with the benchmark."""
    return _without(docs, benchmark_hits(_keyed(docs), read(spark, root, "benchmark")).where("n_hit > 0"))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces personal data by pseudonyms and counts the characters anew."""
    others = [c for c in docs.columns if c != "text"]
    changed = pseudonymise(docs.select(F.struct(*others).alias("row"), "text"), jobs.pseudonym_key(spark), "row")
    length = {"n_chars": F.char_length("text").cast(docs.schema["n_chars"].dataType)}
    return changed.select("row.*", "text").withColumns(length).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents into sequences of token ids."""
    return pack(docs, jobs.tokenizer_path())


STAGES = [
    ("quality classifier", good_quality),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training sequences of all documents below ``root``."""
    docs = read(spark, root, "documents")
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
