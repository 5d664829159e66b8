"""Text operators on small documents, odd ones included, against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from barwise.llm import near_duplicates
from barwise.llm.fingerprints import (containment, distinct_shingles, merged_sketch, resemblance,
                                      shingle_sketch, with_next_text)
from barwise.llm.language import identify_language, learn_languages, ngrams
from barwise.llm.licences import TEMPLATES, licence_passages
from barwise.llm.mixing import WORD_PATTERN, mix_sources, mixed_texts, permuted, word_count
from barwise.llm.near_duplicates import near_duplicate_groups, without_near_duplicates
from barwise.llm.shards import balanced_shards
from barwise.llm.toxicity import fit_model, learn_toxicity, score_toxicity

# Columns beside the documented ones, with names that the operators also use inside.
SCHEMA = "doc_id long, text string, lang string, source string, row string, id long, score double"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n)]


def invented_texts() -> list[str | None]:
    """Made up for the tests: random words, copies, near copies, and odd texts."""
    rng = random.Random(4)
    texts: list[str | None] = []
    for _ in range(6):
        base = words(rng, 60)
        texts.append(" ".join(base))
        for _ in range(6):
            changed = list(base)
            for _ in range(rng.randint(0, 4)):
                changed[rng.randrange(60)] = "other"
            texts.append("\n".join(changed) if rng.random() < 0.5 else " ".join(changed).upper())
    return [*texts, None, "", " \n\t ", "one", "One", "two words", "two words", "été   x",
            " ".join(words(rng, 5_000))]


@pytest.fixture(scope="module")
def docs(spark):
    texts = invented_texts()
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", "r", 1, 0.5)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    cut = "".join(" " if c in "\t\n\x0b\x0c\r " else c.lower() if c.isascii() else c for c in text or "")
    found = [w for w in cut.split(" ") if w]
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_brute_force(docs, width, percent):
    sets = [(r.doc_id, shingles(r.text, width)) for r in docs.collect()]
    group = {i: i for i, _ in sets}
    for i, a in sets:
        for j, b in sets:
            if j < i and a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicate_groups(docs, width=width, percent=percent).collect()
    assert {r.id: (r.n_shingles, r.component_id) for r in found} == {
        i: (len(s), group[i]) for i, s in sets}
    assert len(set(group.values())) < len(group)


def test_tiles_in_many_blocks_lose_no_link(docs, monkeypatch):
    whole = {(r.id, r.component_id) for r in near_duplicate_groups(docs).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 2)
    assert {(r.id, r.component_id) for r in near_duplicate_groups(docs).collect()} == whole


def test_texts_that_share_an_id_are_judged_apart(spark):
    # Made up for the test: one id on a copy, on a text of its own, and on a repeated row.
    own, other, third = (" ".join(f"{c}{i}" for i in range(30)) for c in "abc")
    rows = [(1, own), (2, own + " more"), (2, other), (3, third), (3, third), (4, third)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((r.doc_id, r.text) for r in without_near_duplicates(docs).collect()) == [
        (1, own), (2, other), (3, third)]


def test_bitmaps_bound_the_overlap(spark):
    rng = np.random.default_rng(1)
    for size in (1, 50, 300, 5_000):
        a = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
        b = np.unique(np.concatenate((a[: size // 2], rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64))))
        x, y = near_duplicates.common_width([near_duplicates.parity_bitmap(v) for v in (a, b)])
        most = (len(a) + len(b) - int(np.bitwise_count(x ^ y).sum())) // 2
        assert near_duplicates.overlap(a, b) <= most < near_duplicates.overlap(a, b) + 0.5 * size + 1


def test_one_document_of_each_group_stays(spark, docs):
    kept = [r.doc_id for r in without_near_duplicates(docs).collect()]
    groups = near_duplicate_groups(docs).collect()
    assert sorted(kept) == sorted({r.component_id for r in groups})
    twice = docs.filter("doc_id < 3").unionByName(docs.filter("doc_id = 0"))
    assert without_near_duplicates(twice).filter("doc_id = 0").count() == 1


def test_shards_are_balanced_and_keep_equal_texts_together(docs):
    many = docs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(20)))).withColumn(
        "text", F.when(F.length("text") < 2000, F.concat("text", F.col("copy"))))
    rows = balanced_shards(many, shards=4).toPandas()
    assert len(rows) == many.count()
    sizes = rows.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 4 * rows["size"].max() + 100
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    texts = rows[rows["text_crc32"] != 0].groupby("text_crc32")["shard"].nunique()
    assert texts.max() == 1


def test_mix_meets_its_targets(spark):
    rows = [(i, "w " * (5 + i % 40), f"s{i % 4}" if i % 4 else None) for i in range(800)]
    sized = spark.createDataFrame(rows, "doc_id long, text string, source string").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    runs = mix_sources(sized, "size", "source", "doc_id").toPandas()
    taken = runs.groupby(runs["row"].map(lambda r: r["source"] or "~")).agg(
        words=("words", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert taken["target"].sum() == pytest.approx(taken["size"].sum())
    assert ((taken["words"] - taken["target"]).abs() < 65).all()
    # s1, s2, s3 and the null source weigh 1, 2, 3 and 1.
    assert (taken["target"] / taken["target"].min()).round(6).tolist() == [1, 2, 3, 1]
    again = mix_sources(sized.repartition(5), "size", "source", "doc_id").toPandas()
    order = ["place", "first", "words"]
    assert sorted(map(tuple, again[order].dropna().values)) == sorted(map(tuple, runs[order].dropna().values))
    per_row = runs.groupby(runs["row"].map(lambda r: r["doc_id"])).agg(w=("words", "sum"), n=("size", "first"))
    assert (per_row["w"] <= 3 * per_row["n"]).all()


def test_permutation_visits_every_index_once(spark):
    for count in (1, 2, 7, 100):
        got = spark.range(count).select(permuted(F.col("id"), F.lit(count), F.lit(3))).collect()
        assert sorted(r[0] for r in got) == list(range(count))


def test_mixed_texts_cut_documents_without_changing_words(docs):
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in mixed_texts(docs, block_words=16).collect():
        assert row.text.strip() in texts[row.doc_id]
    # A single source of weight 1 is passed exactly once, so every word comes back.
    alone = docs.withColumn("source", F.lit("s"))
    taken = mixed_texts(alone, block_words=16).groupBy("doc_id").agg(
        F.sum(word_count(F.col("text"))).alias("n")).collect()
    assert {r.doc_id: r.n for r in taken} == {
        i: n for i, t in texts.items() if (n := len(re.findall(WORD_PATTERN, t or "")))}


def test_only_the_last_document_of_a_target_is_cut(spark):
    rng = random.Random(5)
    texts = {i: " ".join(words(rng, 30 + i % 50)) for i in range(300)}
    frame = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in texts.items()],
                                  "doc_id long, text string, source string")
    rows = mixed_texts(frame, block_words=16).collect()
    cut = [r.source for r in rows if r.text != texts[r.doc_id]]
    assert len(cut) == len(set(cut))
    sizes = {s: sum(len(t.split()) for i, t in texts.items() if f"s{i % 3}" == s) for s in ("s0", "s1", "s2")}
    for weight, source in enumerate(sizes, 1):
        taken = sum(len(r.text.split()) for r in rows if r.source == source)
        assert taken == pytest.approx(sum(sizes.values()) * weight / 6, abs=1)
    # The shards mix the sources.
    assert len({r.source for r in rows[:60]}) == 3


def test_a_small_source_is_given_three_times_at_most(spark):
    # Repeated rows and a source that its weight would let give far more than it has.
    rows = [(i // 2, "one two three four five", "a") for i in range(400)]
    rows += [(1000 + i, f"six seven {i}", "b") for i in range(7)] + [(None, None, "b"), (5, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = mixed_texts(frame, block_words=8).toPandas()
    assert texts[texts["source"] == "b"]["doc_id"].value_counts().to_dict() == {1000 + i: 3 for i in range(7)}
    given = texts[texts["source"] == "a"]["text"].str.split().str.len()
    assert given.sum() == 2021 - 3 * 21
    assert (given < 5).sum() <= 1
    sized = frame.withColumn("size", word_count(F.col("text")))
    runs = mix_sources(sized, "size", "source", "doc_id", block_words=8).toPandas()
    assert runs["row_key"].map(lambda key: tuple(key.values())).nunique() == len(rows)
    assert runs.groupby(runs["row"].map(lambda r: r["source"]))["words"].sum().to_dict() == {"a": 1958, "b": 63}


def test_fingerprints(docs):
    rows = with_next_text(docs).select("*", resemblance(F.col("sketch"), F.col("next_sketch")).alias("near"),
                                       distinct_shingles(F.col("sketch")).alias("n"),
                                       containment(F.col("sketch"), merged_sketch(
                                           F.col("sketch"), F.col("next_sketch"))).alias("inside")).collect()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    top = max(texts)
    for r in rows:
        other = texts[r.id - 1 if r.id else top]
        assert r.next_text == other
        a, b = shingles(r.text, 5), shingles(other, 5)
        if a:
            assert r.inside == pytest.approx(1, abs=0.35)
            assert r.n == pytest.approx(len(a), rel=0.4)
        if a or b:
            assert r.near == pytest.approx(len(a & b) / len(a | b), abs=0.25)
    assert docs.filter("doc_id < 0").select(shingle_sketch(F.col("text"))).count() == 0


def test_licences(spark):
    texts = ["Some words.\nreleased under  the MIT license\nmore", "Licensed under the Apache License, Version 1.1.",
             "the license of the city", None, "", "All rights reserved.\r\nx"]
    found = licence_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.id, r.licence) for r in found) == [(0, "mit"), (1, "apache"), (5, "all-rights-reserved")]


def test_licences_among_other_words(spark):
    # Made-up texts around real licence wordings.
    rng = random.Random(6)
    wording = {name: text for name, text in TEMPLATES if name in ("mit", "gpl")}  # the last of each: whole texts
    notice = next(text for name, text in TEMPLATES if name == "gpl" and text.startswith("This program"))
    around = " ".join(words(rng, 300))
    texts = ["This library is released under the MIT License.", "Copyright 2020 Foo Authors. All rights reserved.",
             "# tool.py\n#\n# " + notice.replace(" the ", "\n# the ") + "\n#\n# " + around,
             f"{around} {wording['mit']} {around}", f"{around}\n{wording['gpl']}\n{around}",
             "Released under the MIT License. More words here. All rights reserved."]
    found = licence_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r.id, r.licence) for r in found) == [
        (0, "mit"), (1, "all-rights-reserved"), (2, "gpl"), (3, "mit"), (4, "gpl"), (5, "all-rights-reserved"), (5, "mit")]
    passages = {r.id: r.passage for r in found}
    assert passages[0] == "released under the MIT License."
    assert len(passages[4]) > 0.99 * len(wording["gpl"])
    assert all(r.dice > 0.99 for r in found)


def test_languages_and_undetermined_texts(spark):
    # Two made-up languages with letters of their own.
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, 40, "abcde" if i % 2 else "vwxyz")), "aa" if i % 2 else "vv")
            for i in range(80)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    filters = learn_languages(frame.filter("doc_id < 60"))
    new = frame.filter("doc_id >= 60").withColumn("score", F.lit("kept"))
    assert all(r.lang == r.lang_pred and r.score == "kept"
               for r in identify_language(new, filters, score_col="share").collect())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (4, "日本"), (5, "½ ² ①")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in identify_language(odd, filters).collect()}
    assert [got[i] for i in (1, 2, 3, 5)] == ["und"] * 4 and got[4] in ("aa", "vv")
    nothing = learn_languages(frame.filter("doc_id < 0"))
    assert {r.lang_pred for r in identify_language(new, nothing, score_col="share").collect()} == {"und"}


def test_ngrams_equal_plain_windows_of_letters():
    for text in ("Ab c", "ÉtÉ, été!", "x2²y½", "a", "  \n", "日本 語"):
        letters = " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())
        padded = f" {letters} ".ljust(4)
        plain = [padded[i:i + 4] for i in range(len(padded) - 3)] if letters else []
        found = ngrams(text).tolist()
        assert len(found) == len(plain)
        assert len(set(zip(found, plain))) == len(set(found)) == len(set(plain))


def test_toxicity_is_learned_from_positives_and_unlabelled_texts(spark):
    # Made up: "zork" and words that begin with "grmbl" stand for insults.
    rng = random.Random(2)
    rows = []
    for i in range(600):
        text, toxic = words(rng, 30), i % 6 == 0
        if toxic:
            text[3] = "Zork!" if i % 12 else "grmbl" + words(rng, 1)[0]
        rows.append((i, " ".join(text), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = frame.filter("doc_id < 400 and doc_id % 3 != 1").select("doc_id", "toxic")
    model = learn_toxicity(frame.filter("doc_id < 400"), labels)
    scored = score_toxicity(frame.filter("doc_id >= 400"), model).collect()
    right = sum((r.score >= 0.3) == bool(r.toxic) for r in scored)
    assert right >= 0.97 * len(scored)
    assert 0 <= model.score(None) == model.score("") < 0.3
    assert fit_model({}, [], np.empty(0, bool), 0.1).score("x") == pytest.approx(0.1)


def test_empty_tables(spark, docs):
    none = docs.filter("doc_id < 0")
    assert near_duplicate_groups(none).count() == 0
    assert balanced_shards(none).count() == 0
    assert mixed_texts(none).count() == 0
    assert with_next_text(none).count() == 0
    assert licence_passages(none).count() == 0
