"""The text jobs over the tables of a folder.

Each takes (spark, folder), reads whole tables and returns one row per document, query,
passage or conversation.  What a model is learned from is kept apart from the rows that
its results are judged on, by a hash of the document's id.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import stored, table
from barwise.llm.filter_audit import audit_filters, quality_filters, repeats_earlier, text_identity
from barwise.llm.language import identify_language, learn_languages
from barwise.llm.licences import licence_passages
from barwise.llm.mixing import mix_sources, word_count
from barwise.llm.near_duplicates import near_duplicate_groups
from barwise.llm.pieces import piece_digests, read_model
from barwise.llm.shards import balanced_shards
from barwise.llm.simhash import fingerprint_groups
from barwise.llm.toxicity import learn_toxicity, score_toxicity
from barwise.llm.vector_search import top_k

TOXIC_FROM = 0.3
PIECE_MODEL = "piece_bpe_32k.model"


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id as text leaves ``fold`` when divided by ``folds``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels."""
    docs, held_out = table(spark, folder, "documents"), in_fold(4, 2)
    model = learn_toxicity(docs.filter(~held_out), table(spark, folder, "labels").filter(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its wording and how well it matches."""
    return licence_passages(table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = table(spark, folder, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "words")
    runs = mix_sources(sizes, "size", "source", "doc_id")
    return (runs.groupBy("row_key", F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target")
            .agg(F.coalesce(F.sum("words"), F.lit(0)).alias("taken")).drop("row_key"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    docs, held_out = table(spark, folder, "documents"), in_fold(5, 0)
    filters = learn_languages(docs.filter(~held_out))
    return identify_language(docs.select("doc_id", "text"), filters).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicate_groups(table(spark, folder, "documents"), width=3, percent=90).select(
        F.col("id").alias("doc_id"), "n_shingles", "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of nearly equal byte size; equal texts stay together."""
    return balanced_shards(table(spark, folder, "documents"), shards=8).select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    is_query = F.coalesce(F.col("vec_id") % 50 == 0, F.lit(False))
    return top_k(table(spark, folder, "embeddings"), is_query).select(
        "query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Digests of the SentencePiece ids of every document and of the text they decode to.

    ``model`` is the path of a model file; by default one in the folder TOKENIZER_DIR.
    """
    content = read_model(model or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return piece_digests(table(spark, folder, "documents").select("doc_id", "text"), content).select(
        "doc_id", "pieces.*")


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove from each language, in all orders of application.

    The filters are those of ``quality_filters`` and E, texts that repeat an earlier one.
    """
    found = quality_filters(F.coalesce("text", F.lit("")))
    # Short rows are stored, so texts are read once.
    rows = stored(table(spark, folder, "documents").select(
        "doc_id", "lang", text_identity(F.col("text")).alias("identity"),
        *[c.alias(name) for name, c in found.items()]), "failures")
    labels = table(spark, folder, "labels").select("doc_id", "quality", "toxic")
    fails = {name: F.col(name) for name in found} | {"E": F.col("repeats")}
    marks = {"good": F.col("quality") == 1, "toxic": F.col("toxic") == 1}
    return audit_filters(repeats_earlier(rows, "identity").join(labels, "doc_id", "left"), fails, marks,
                         F.col("lang"))


def close_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of every document, and the groups within three bits of each other."""
    return fingerprint_groups(table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id")
