"""Whole jobs over a folder of document tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubtally.config import output_root
from clubtally.llm import quality_classifier
from clubtally.llm.collocations import mine_phrases
from clubtally.llm.decontamination import benchmark_hits
from clubtally.llm.lattice import score_texts
from clubtally.llm.license_scan import scan_licenses
from clubtally.llm.line_frequency import frequent_lines
from clubtally.llm.near_duplicates import near_duplicate_groups
from clubtally.llm.packing import pack
from clubtally.llm.pseudonyms import pseudonymise
from clubtally.llm.sharding import assign_shards
from clubtally.llm.tables import doc_hash_remainder, read
from clubtally.llm.token_store import read_token_store, write_token_store
from clubtally.llm.url_filter import judge_urls
from clubtally.llm.whitening import fit_whitening, whiten

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_FILE = "piece_bpe_32k.model"
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SHARDS = 24
# Every fifth document, by a hash of its id, is kept for measuring the classifier.
QUALITY_FOLDS = 5
GOOD_FROM = 0.3
SCORING_FOLDS, HELD_OUT_FOLD = 7, 2
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
# The key that counts is set by whoever runs the job; this one hides nothing.
PSEUDONYM_KEY_SETTING = "spark.clubtally.pseudonymKey"
PUBLIC_KEY = "clubtally"


def tokenizer_path() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret in ``spark.clubtally.pseudonymKey``, or a public one for trials."""
    return spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_KEY).encode()


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonymise(read(spark, root, "documents"), pseudonym_key(spark), "doc_id")


def fitted_quality(spark: SparkSession, root: str) -> quality_classifier.RuleModel:
    """The rule model learned from the labelled documents that are not held out."""
    labels = read(spark, root, "labels").where(doc_hash_remainder(QUALITY_FOLDS) != 0)
    return quality_classifier.fit(read(spark, root, "documents"), labels)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and class of every document."""
    scored = quality_classifier.score_quality(read(spark, root, "documents"), fitted_quality(spark, root), "doc_id")
    return scored.select("doc_id", (doc_hash_remainder(QUALITY_FOLDS) == 0).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def line_frequency_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document, and whether it keeps enough lines of its own."""
    return frequent_lines(read(spark, root, "documents"))


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document under a word and a subword model."""
    return score_texts(read(spark, root, "documents"), doc_hash_remainder(SCORING_FOLDS) == HELD_OUT_FOLD,
                       os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's address is allowed or blocked."""
    return judge_urls(read(spark, root, "pages"), URL_RULES)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licences that each document names."""
    return scan_licenses(spark, read(spark, root, "documents")).withColumnsRenamed(
        {"n_phrases": "n_base", "phrase_labels": "base_labels"})


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as training sequences of at most 2048 tokens, without the ids."""
    return pack(read(spark, root, "documents"), tokenizer_path(), with_ids=False, keep_words=True).drop("ids")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read(spark, root, "documents"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """What each document shares with benchmark items, with a digest of their ids."""
    hits = benchmark_hits(read(spark, root, "documents"), read(spark, root, "benchmark"))
    ids = F.array_join(F.array_sort(F.col("items").cast("array<string>")), ",")
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                       F.sha2(ids.cast("binary"), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"), "spans")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    law = F.lit("bytes").alias("law")
    return assign_shards(read(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", law, "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Each embedding's coordinates on the 16 strongest components, scaled to unit variance."""
    vectors = read(spark, root, "embeddings")
    model = fit_whitening(vectors)
    explained = F.array(*(F.lit(float(v)) for v in model.explained)).cast("array<double>")
    return whiten(vectors, model).select(
        "vec_id", F.lit(model.n).cast("bigint").alias("n"), F.expr("try_cast(deviation AS bigint)").alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened",
        explained[F.col("at")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    found = mine_phrases(read(spark, root, "documents"))
    return found.withColumn("rank", F.col("rank").cast("bigint"))


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents' token ids to a store in the output folder and describes what is read back."""
    folder = f"{output_root(spark)}/token_ids"
    write_token_store(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], BYTE_LEVEL_FILE), folder, keep_words=True)
    # The next run replaces the store.
    return read_token_store(spark, folder, with_ids=False).drop("ids").checkpoint()
