"""Language identification with n-gram filters that hold a bit for each language.

Every language has a Bloom filter of its typical character n-grams.  The filters are
stored bit-sliced: one row of bits per slot, one bit per language, so a single lookup
tells all languages that contain an n-gram.  The hits of each language over the whole
text, less those expected by chance from how full its filter is, decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.llm.common import ready
from barwise.llm.shingles import mix

NGRAM = 4               # characters, with one blank before and after the text
SLOTS = 1 << 20         # slots of the filters; each n-gram sets two
TEXTS_PER_LANGUAGE = 1_500   # labelled texts that a fit reads of each language (about)
NGRAMS_PER_LANGUAGE = 60_000  # typical n-grams that a filter takes, the most frequent first
UNDETERMINED = "und"

NOT_LETTERS = re.compile(r"[\W\d_]+")  # nearly: numerals such as a superscript two pass as words


def ngrams(text: str | None) -> np.ndarray:
    """Hashes of the n-grams of a text, lower-cased, with anything but letters as blanks.

    Empty if the text is null or has no letter.
    """
    letters = NOT_LETTERS.sub(" ", (text or "").lower()).strip()
    if not letters.replace(" ", "").isalpha():
        letters = " ".join("".join(c if c.isalpha() else " " for c in letters).split())
    if not letters:
        return np.empty(0, np.uint64)
    codes = np.frombuffer(f" {letters} ".ljust(NGRAM).encode("utf-32-le", "surrogatepass"),
                          np.uint32).astype(np.uint64)
    packed = codes[:len(codes) - NGRAM + 1].copy()
    for i in range(1, NGRAM):
        packed = packed * np.uint64(0x100000001B3) + codes[i:len(codes) - NGRAM + 1 + i]
    return mix(packed)


def slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (grams & np.uint64(SLOTS - 1)), ((grams >> np.uint64(32)) & np.uint64(SLOTS - 1))


@dataclass
class LanguageFilters:
    """Languages in bit order, the filter rows, and the chance of a false hit for each."""

    languages: list[str]
    rows: np.ndarray
    false_hits: np.ndarray

    def predict(self, text: str | None) -> tuple[str, float]:
        """Language and its share of hits, corrected for false ones (0 to 1).

        ``und`` for a null text, one without letters, or if no language was learned.
        Ties go to the first language in order.
        """
        grams = ngrams(text)
        if not len(grams) or not self.languages:
            return UNDETERMINED, 0.0
        one, two = slots(grams)
        both = self.rows[one] & self.rows[two]
        hits = np.unpackbits(both, axis=1, count=len(self.languages), bitorder="little").sum(
            axis=0, dtype=np.int64) / len(grams)
        real = np.clip((hits - self.false_hits) / (1 - self.false_hits), 0, 1)
        best = int(np.argmax(real))
        return self.languages[best], float(real[best])


def build_filters(languages: list[str], grams: np.ndarray, owners: np.ndarray) -> LanguageFilters:
    """Filters in which n-gram ``grams[i]`` belongs to ``languages[owners[i]]``."""
    rows = np.zeros((SLOTS, max(1, -(-len(languages) // 8))), np.uint8)
    for slot in slots(grams):
        np.bitwise_or.at(rows, (slot, owners // 8), (1 << (owners % 8)).astype(np.uint8))
    filled = np.unpackbits(rows, axis=1, count=len(languages), bitorder="little").mean(axis=0)
    return LanguageFilters(languages, rows, np.minimum(filled ** 2, 0.99))


def learn_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    lang_col: str = "lang", texts: int | None = TEXTS_PER_LANGUAGE,
                    most_ngrams: int | None = NGRAMS_PER_LANGUAGE) -> LanguageFilters:
    """Learn the filters from the texts of ``docs`` that have a language.

    An n-gram is typical of a language if it is at least half as frequent there as in
    the language where it is most frequent, so related languages share n-grams.  About
    ``texts`` whole texts of each language are read, chosen by a hash of the id, and the
    ``most_ngrams`` most frequent n-grams are kept; None lifts either bound.  Null ids,
    texts and languages are left out.
    """
    ready(docs.sparkSession)
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                        F.col(lang_col).alias("lang")).filter(
        "id is not null and text is not null and lang is not null")
    share = F.lit(1.0) if texts is None else F.lit(float(texts)) / F.count("*")
    rates = named.groupBy("lang").agg(share.alias("rate"))
    unit = F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(1 << 30)) / float(1 << 30)
    chosen = named.join(F.broadcast(rates), "lang").filter(unit < F.col("rate"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, group in batch.groupby("lang")["text"]:
                found = [ngrams(t) for t in group]
                grams, times = np.unique(np.concatenate(found), return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "times": times})

    counts = (chosen.select("lang", "text").mapInPandas(count, "lang string, gram long, times long")
              .groupBy("lang", "gram").agg(F.sum("times").alias("times")))
    of_lang, of_gram = Window.partitionBy("lang"), Window.partitionBy("gram")
    typical = (counts.withColumn("share", F.col("times") / F.sum("times").over(of_lang))
               .withColumn("most", F.max("share").over(of_gram))
               .filter("times >= 3 and share >= 0.5 * most")
               .withColumn("place", F.row_number().over(of_lang.orderBy(F.desc("times"), "gram")))
               .filter("true" if most_ngrams is None else F.col("place") <= most_ngrams).select("lang", "gram").toPandas())
    languages = sorted(typical["lang"].unique())
    owners = typical["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    return build_filters(languages, typical["gram"].to_numpy(np.int64).view(np.uint64), owners)


def identify_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text",
                      lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its score."""
    ready(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(  # SLOTS rows of a few bytes
        (filters.languages, filters.rows, filters.false_hits))

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = LanguageFilters(*shared.value)
        for texts in batches:
            yield pd.DataFrame([known.predict(t) for t in texts], columns=["lang", "score"])

    packed = F.struct(F.col("*")).alias("row")
    return (docs.select(packed, predict(F.col(text_col)).alias("found"))
            .select("row.*", F.col("found.lang").alias(lang_col),
                    F.col("found.score").alias(score_col)))
