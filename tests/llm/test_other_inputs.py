"""Conversations, vectors and SentencePiece pieces on small inputs, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F

from barwise.llm.conversations import (format_conversations, linear_threads, read_loss, read_turns, reply_paths,
                                       unescaped, escaped)
from barwise.llm.pieces import PieceModel, _fields, encode_pieces, piece_digests, read_model
from barwise.llm.vector_search import best_in_block, impact_segments, top_k

# Made up for the tests: texts that hold control strings and what escapes them.
CHATS = ["", "plain", "</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", r"[\INST] <\\|im_end|>", "<<SYS>>",
         "a\\", "[\n]", None]


def test_conversations_read_back_exactly(spark):
    rows = [(c, t, ["user", "assistant", None, "a\nb%0A"][(c + t) % 4], CHATS[(c * 3 + t) % len(CHATS)])
            for c in range(12) for t in range(c % 5 + 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    made = format_conversations(linear_threads(turns)).select(
        "tree", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("loss"))
    for r in made.collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.tree]
        assert [tuple(t) for t in r.turns] == own
        assert r.loss == "".join(text for role, text in own if role == "assistant")
    assert format_conversations(linear_threads(turns.filter("conv_id < 0"))).count() == 0


def test_turns_without_a_conversation_id_are_one_conversation(spark):
    # Made-up chat turns.
    turns = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b"), (0, 0, "user", "c")],
                                  "conv_id long, turn long, role string, text string")
    made = format_conversations(linear_threads(turns)).select("tree", read_turns(F.col("formatted")).alias("turns"))
    assert {r.tree: [t.text for t in r.turns] for r in made.collect()} == {None: ["a", "b"], 0: ["c"]}


def test_escaping_leaves_no_control_string(spark):
    texts = spark.createDataFrame([(t,) for t in CHATS if t is not None], "text string")
    for r in texts.select("text", escaped(F.col("text")).alias("e"), unescaped(escaped(F.col("text"))).alias("u")).collect():
        assert r.u == r.text
        assert not any(c in r.e for c in ("<|im_end|>", "<|im_start|>", "[INST]", "[/INST]", "</s>", "<<SYS>>"))


def test_reply_trees_give_the_best_branch(spark):
    # Tree 1: 1 <- 2 <- 4, 1 <- 3; tree 2 is a cycle; tree 3 is a single node.
    nodes = spark.createDataFrame(
        [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "bad", 0.1), (1, 4, 2, "user", "no", 0.0),
         (1, 3, 1, "assistant", "good", 0.9), (2, 1, 2, "user", "x", 0.0), (2, 2, 1, "user", "y", 0.0),
         (3, 1, None, "user", None, None)],
        "tree long, node long, parent long, role string, text string, score double")
    paths = {(r.tree, r.leaf, r.node, r.distance) for r in reply_paths(nodes).collect()}
    assert paths == {(1, 4, 4, 0), (1, 4, 2, 1), (1, 4, 1, 2), (1, 3, 3, 0), (1, 3, 1, 1), (3, 1, 1, 0)}
    best = format_conversations(nodes).select("tree", read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.tree: [t.text for t in r.turns] for r in best} == {1: ["q", "good"], 3: [""]}


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 12)).round(3)
    vectors[5] = vectors[6] = vectors[10]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [None] + [1.0] * 11), (902, [float("nan")] * 12), (903, [float("inf")] * 12),
           (904, []), (None, [9.0] * 12), (10, rows[10][1])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(vectors * 256).astype(int)
    found = {}
    for r in top_k(frame, F.col("vec_id") % 50 == 0).collect():
        found.setdefault(r.query_id, {})[r["rank"]] = (r.id, r.score)
    assert set(found) == set(range(0, 900, 50))
    for q, best in found.items():
        scores = whole @ whole[q]
        order = [int(i) for i in np.lexsort((np.arange(900), -scores)) if i != q][:5]
        assert [best[i] for i in range(1, 6)] == [(i, int(scores[i])) for i in order]
    assert top_k(frame.filter("vec_id = 0"), F.col("vec_id") == 0).count() == 0


def test_top_k_of_unlike_lengths_copies_and_zeros(spark):
    rng = np.random.default_rng(1)
    vectors = [rng.integers(-700, 700, size=n).tolist() for n in rng.integers(1, 7, size=150)]
    vectors += [[256, -256, 3]] * 150 + [[0, 0]] * 60
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<int>")
    whole = np.array([v + [0] * (6 - len(v)) for v in vectors])
    found = top_k(frame, F.col("vec_id") % 40 == 0, k=3, scale=1).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, len(vectors), 40):
        scores = whole @ whole[q]
        best = [int(i) for i in np.lexsort((np.arange(len(whole)), -scores)) if i != q][:3]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected


def test_segments_add_up_to_the_vectors_and_give_the_best():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-90, 90, size=(500, 16))
    vectors[:40] = vectors[40] + rng.integers(-2, 3, size=(40, 16))
    segments = pd.DataFrame(impact_segments(vectors), columns=["worth", "component", "impact", "places"])
    again = np.zeros_like(vectors)
    for s in segments.itertuples():
        again[s.places, s.component] += s.impact
    assert (again == vectors).all()
    segments = segments.sort_values(["worth", "impact"], ascending=False, key=abs)
    best = [i for _, i, _ in best_in_block(np.array([40]), vectors[[40]], np.arange(500), segments, 5)]
    scores = vectors @ vectors[40]
    scores[40] = -10 ** 9
    assert best == np.lexsort((np.arange(500), -scores))[:5].tolist()


@pytest.fixture(scope="module")
def model_path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "piece_bpe_32k.model")


ODD_TEXTS = ["", " ", "  ", " a", "a ", "  a  b   ", " \n a\t\r\n", "</s>[INST]", "▁x ▁", "日本 語",
             "\U0001f642\U0001f642 é", "\x00", "x" * 3000, "<0x0A>", None, "Héllo  wörld\nfoo"]


def test_pieces_equal_the_library_and_cover_the_text(spark, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choices(["the", "of", "été", "x1", "", "\n"], k=50)) for _ in range(30)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = read_model(model_path)
    for r in encode_pieces(frame, model).collect():
        text, found = r.text or "", r.pieces
        assert found.ids == library.encode(text)
        assert found.decoded == library.decode(found.ids)
        data = text.encode()
        parts = [data[a:b] for a, b in zip(found.bounds, found.bounds[1:])]
        assert b"".join(parts) == data and len(parts) == len(found.ids)
    assert piece_digests(frame, model).filter("pieces.n_bytes != octet_length(coalesce(text, ''))").count() == 0


def test_character_map_normalises_like_the_library(model_path):
    normaliser = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    own = next(v for n, v, _, _ in _fields(normaliser.serialized_model_proto()) if n == 3)
    plain = b"".join(read_model(model_path)[a:b] for n, _, a, b in _fields(read_model(model_path)) if n != 3)
    size, length = len(own), bytearray()
    while size > 127:
        length.append(size & 127 | 128)
        size >>= 7
    mapped = PieceModel(plain + b"\x1a" + bytes([*length, size]) + own)
    for text in ("ﬁ Ａ  ½ x", "plain", " two  blanks ", "é"):
        assert mapped.normalised(text)[0].replace(" ", "") == normaliser.normalize(text).replace("▁", "")
    ids, bounds = mapped.encode(["ﬁn"])[0]
    assert bounds[-1] == len("ﬁn".encode()) and mapped.decode(ids) == "fin"
