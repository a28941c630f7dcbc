"""Encoding against a plain best-path search, exact round trips, and chunks of giant texts."""

import random

import numpy as np
import pytest

from lakeloom.llm.pieces import SPACE, border_states, decode_pieces, encode_texts, load_codec, product


@pytest.fixture(scope="module")
def codec():
    return load_codec()


def total(codec, ids):
    """Score of the pieces; a character written as bytes counts once."""
    score = 0.0
    for i in map(int, ids):
        piece = codec.encoder.id_to_piece(i)
        if codec.encoder.is_byte(i):
            score += codec.unknown if int(piece[3:5], 16) & 0xC0 != 0x80 else 0
        else:
            score += codec.scores[piece.replace(SPACE, " ")]
    return score


def invented(rng, n):
    return "".join(rng.choice(["the ", "ation", "é", " ", "x9", "漢", "\n", "ing ", "🙂", SPACE]) for _ in range(n))


def test_best_total_and_round_trip(codec):
    rng = random.Random(4)
    for n in (1, 2, 5, 40, 90):
        text = invented(rng, n)
        ids = codec.encode(text)
        assert total(codec, ids) == pytest.approx(codec.best_scores(" " + text, 1, 1)[0, 0], abs=1e-2)
        assert codec.decode(ids) == text
    for text in ["", " ", "  a  b ", "\x00a\n\n", SPACE, f"{SPACE} x", "a<0x41>b<s>", "﻿x", "é"]:
        assert codec.decode(codec.encode(text)) == text


def test_product_is_associative():
    a, b, c = np.random.default_rng(0).integers(-9, 0, (3, 4, 4)).astype(float)
    assert (product(product(a, b), c) == product(a, product(b, c))).all()
    assert border_states(np.zeros((1, 4, 4))).tolist() == [0, 0]


def test_chunks_give_the_best_total(spark, codec):
    rng = random.Random(8)
    texts = [invented(rng, n) for n in (0, 3, 30, 200, 900)]
    texts += ["internationalization" * 40, "a" * 64, "a" * 65, "the " * 100, " " * 200, None]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "x"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, pieces string")
    got = encode_texts(docs, codec, chunk=64).collect()
    assert sorted(str(r.doc_id) for r in got) == sorted(str(r[0]) for r in rows)
    for r in got:
        text = texts[4 if r.doc_id is None else r.doc_id] or ""
        assert codec.decode(r.pieces) == text
        if text:
            assert total(codec, r.pieces) == pytest.approx(total(codec, codec.encode(text)), abs=1e-2)
    back = decode_pieces(encode_texts(docs, codec), codec).collect()
    assert sorted(map(str, back)) == sorted(str(r) for r in docs.selectExpr("doc_id", "coalesce(text, '') text").collect())
    assert encode_texts(docs.limit(0), codec).collect() == []
