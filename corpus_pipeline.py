"""From raw documents to packed training sequences, in five stages.

Each stage takes (session, documents, folder of the tables) and returns a DataFrame; all but the last
return the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfold.llm import language_id, line_dedup, mixing, ngram_join, packing
from crossfold.llm.tables import stored, without_ids
from crossfold.sources.tables import read_table

#: A document stays if its most likely language has at least this probability.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents without letters and those in none of the labelled languages."""
    found = docs.withColumn("__found", language_id.identify(language_id.fit(docs), F.col("text")))
    return found.where(f"__found.score >= {LEAST_SCORE}").drop("__found")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops lines that an earlier document has, and documents of which nothing else is left."""
    rest = line_dedup.drop_repeated_lines(docs).where("removed_lines = 0 or text rlike '\\\\S'")
    return rest.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one document of each group that shares most of its word shingles."""
    copies = stored(ngram_join.link_texts(docs).where("doc_id != component_id").select("doc_id"), "near-duplicates")
    return without_ids(docs, copies, "doc_id")


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Repeats and leaves out documents so that each source has its share of the mix."""
    taken = mixing.mix_sources(docs).where("copies > 0").select("doc_id", "copies")
    return docs.join(taken, "doc_id").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' token pieces and their places in training sequences."""
    return packing.pack(packing.token_pieces(docs), F.struct("doc_id", "start"), "length", "length")


STAGES = [
    ("language identification", keep_known_languages),
    ("line deduplication", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing to target weights", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over ``<tables>/documents.parquet``, each written before the next one reads it."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), "corpus")
    return STAGES[-1][1](spark, docs, tables)
