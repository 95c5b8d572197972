"""The operators applied to a folder of tables, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poolmart.llm.ball_tree import nearest_vectors
from poolmart.llm.decontamination import find_leaks
from poolmart.llm.hard_negatives import mine_negatives
from poolmart.llm.importance import resample
from poolmart.llm.license_scan import scan_licenses
from poolmart.llm.packing import digest_sequences, join_sequences, pack_documents
from poolmart.llm.repeated_passages import remove_repeats
from poolmart.llm.set_links import linked_documents
from poolmart.llm.shards import shard_documents, write_shards
from poolmart.llm.tables import stored
from poolmart.llm.toxicity import score_documents, train
from poolmart.llm.whitening import whiten
from poolmart.session import new_work_dir

#: A document counts as toxic from this score on.
TOXIC = 0.3


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out() -> F.Column:
    """A quarter of all documents, by checksum of the id, that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def shard_by_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Eight written shards of near-equal bytes, compact in language and length, and what stands where in them."""
    written = write_shards(shard_documents(read(spark, root, "documents"), shards=8), new_work_dir(spark, "shards"))
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                          F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark passages, which would spoil an evaluation."""
    return find_leaks(read(spark, root, "documents"), read(spark, root, "benchmark"))


def quality_sample(spark: SparkSession, root: str) -> DataFrame:
    """Documents drawn for their likeness to those labelled as good."""
    good = read(spark, root, "labels").where("quality = 1")
    return resample(read(spark, root, "documents"), good).where("drawn").drop("drawn")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in every document, to decide what may be used."""
    return scan_licenses(read(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model that learns from three quarters of the labels."""
    docs = read(spark, root, "documents")
    model = train(docs, read(spark, root, "labels").where(~held_out()))
    return score_documents(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word runs."""
    return linked_documents(read(spark, root, "documents"), shingle_words=4, percent=85)


def training_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, which are written, and what stands where in them."""
    packed = pack_documents(read(spark, root, "documents"), vocabulary_path(), capacity=2048, end_id=0, with_ids=True, width=2)
    return digest_sequences(stored(join_sequences(packed), "sequences", "zstd"), width=2)


def most_similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others, in whole steps of 1/1024."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = read(spark, root, "embeddings").where(finite).select(
        "vec_id", F.expr("transform(embedding, x -> floor(1024 * double(x)))").alias("vector"))
    return nearest_vectors(vectors, "vec_id % 100 = 0", k=10)


def without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that stand elsewhere too."""
    return remove_repeats(read(spark, root, "documents"), least_words=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _steps(embeddings: DataFrame, steps: int, offset: int = 0) -> DataFrame:
    """Embeddings in whole steps of ``1 / steps``, without those that hold a null or non-finite value."""
    finite = "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    return embeddings.where(finite).withColumn(
        "vector", F.expr(f"transform(embedding, x -> floor({steps} * double(x)) + {offset})"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 32 leading principal components, scaled to unit variance."""
    return whiten(_steps(read(spark, root, "embeddings"), 64, 1_000_000), components=32).select(
        "vec_id", "component", "n", F.col("deviation").cast("long").alias("deviation"), "whitened", "explained", "identity_error")


def hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Embeddings that every hundredth one could take for its own label, to train an encoder on."""
    return mine_negatives(_steps(embeddings, 256), "vec_id % 100 = 0")
