"""The corpus pipeline: from raw documents to the tokens of a weighted, clean mix.

Every stage takes (spark, docs, folder) and works on all that the stage before it kept.
``run`` writes each result to the shared work folder and starts the next stage from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.common import stored, table
from barwise.llm.language import UNDETERMINED, identify_language, learn_languages
from barwise.llm.mixing import mixed_texts
from barwise.llm.near_duplicates import without_near_duplicates
from barwise.llm.pieces import encode_pieces, read_model
from barwise.llm.queries import PIECE_MODEL, TOXIC_FROM
from barwise.llm.toxicity import learn_toxicity, score_toxicity

LEAST_LANGUAGE_SCORE = 0.2  # below it, a text has too few n-grams of any known language


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those in no language of the collection."""
    found = identify_language(docs, learn_languages(docs), lang_col="_language", score_col="_share")
    return found.filter((F.col("_language") != UNDETERMINED)
                        & (F.col("_share") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity classifiers score as toxic."""
    model = learn_toxicity(docs, table(spark, folder, "labels"))
    return score_toxicity(docs, model, score_col="_toxicity").filter(
        F.col("_toxicity") < TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return without_near_duplicates(docs)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take words of each source up to its target; repeated or cut documents follow from it."""
    return mixed_texts(docs)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, with the bytes that each token covers."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    return encode_pieces(docs, model).select("doc_id", "source", "pieces.ids", "pieces.bounds")


STAGES = [
    ("language identification", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_by_weight),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
