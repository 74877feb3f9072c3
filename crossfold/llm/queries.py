"""Jobs over the shared tables: each function takes a session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfold.llm import alignment, bpe, embedding_dedup, language_id, line_dedup, mixing, ngram_join, packing, sharding
from crossfold.sources.tables import read_table

SHARDS = 16


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's token ids, cut and packed into sequences of at most 1024."""
    pieces = packing.token_pieces(read_table(spark, tables, "documents"))
    return packing.pack(pieces, F.struct("doc_id", "start"), "length", "length")


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words a mix of one and a half times all words takes from each document."""
    return mixing.mix_sources(read_table(spark, tables, "documents")).select(
        "doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The shard of every document by its id, before and after one more shard is added."""
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(rows, "doc_id", SHARDS)


def identified_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    documents = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    net = language_id.fit(documents.where(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.identify(net, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def linked_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.95."""
    return embedding_dedup.link_vectors(read_table(spark, tables, "embeddings"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their word shingles."""
    return ngram_join.link_texts(read_table(spark, tables, "documents"))


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that an earlier document or line already has."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables, "documents"))


def aligned_tokenizers(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, and how usual those pairs are."""
    return alignment.align_texts(read_table(spark, tables, "documents"))


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    coded = bpe.encode_and_decode(read_table(spark, tables, "documents"), entries=True)
    return coded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
