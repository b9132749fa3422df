"""The operators applied to whole tables.

Every job takes ``(spark, folder)``, where ``folder`` holds the tables as
``<name>.parquet``, and returns a DataFrame.  Vocabulary files are looked up
in the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlake.llm import (best_fit, byte_bpe, exact, grid_join, packing, quality, repeats, search, simhash,
                             token_counts, token_files)
from trafficlake.llm.words import default_tokenizer

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and the text they decode to, as digests."""
    return byte_bpe.round_trip_digests(table(spark, folder, "documents"), default_tokenizer(BYTE_RANKS))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences."""
    return packing.pack_documents(table(spark, folder, "documents"), default_tokenizer(WORD_TOKENIZER))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the copy that stays and the size of its group."""
    return exact.exact_groups(table(spark, folder, "documents"))


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as read back from token files."""
    return token_files.token_file_digest(table(spark, folder, "documents"), default_tokenizer(WORD_TOKENIZER))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size in bytes and tokens of every document."""
    return token_counts.count_tokens(table(spark, folder, "documents"), default_tokenizer(WORD_TOKENIZER))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For each embedding its near-duplicates' number and its group."""
    return grid_join.near_embeddings(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document its SimHash fingerprint and its group."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def held_out(id: str = "doc_id") -> Column:
    """The third of documents whose labels no model sees."""
    return F.crc32(F.col(id).cast("string")) % 3 == 1


def quality_model(spark: SparkSession, folder: str) -> quality.QualityModel:
    labels = table(spark, folder, "labels").where(~held_out())
    return quality.fit_quality(table(spark, folder, "documents"), labels)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    scores = quality.score_quality(table(spark, folder, "documents"), quality_model(spark, folder))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 400 bytes or more
    that occur more than once."""
    return repeats.removal_report(table(spark, folder, "documents"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item."""
    return search.search(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def best_packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document lies in the fewest training sequences."""
    return best_fit.pack_best(table(spark, folder, "documents"), default_tokenizer(BYTE_TOKENIZER))
