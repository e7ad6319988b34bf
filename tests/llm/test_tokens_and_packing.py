"""Token ids, packed sequences and token files give back every id."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from samples import SCHEMA, documents
from tokenizers import Tokenizer

from settlekit.llm import curve_packing, simple8b, tokens
from settlekit.session import run_folder

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


def test_ids_by_word_equal_those_of_whole_texts(whole):
    words = tokens.WordIds(PATH)
    for text in [r[1] or "" for r in documents()] + ["it's we'LL, é É. a.b ...,. x,. 12,5 ÉTÉ", "a b c",
                                                    "x <|endoftext|> <|ENDOFTEXT|>y"]:
        assert np.frombuffer(words.of_text(text.encode()), words.dtype).tolist() == whole(text)[:-1]


def test_texts_encoded_together_have_the_same_ids(whole):
    texts = [r[1] or "" for r in documents()] + ["", "  ", "a  É b, ", "x <|endoftext|> Y", "<|endoftext|>", "\n\n", "\x1c,\x85 \u4f60\u597d"]
    words = tokens.WordIds(PATH)
    found = words.of_texts([t.encode() for t in texts])
    assert [np.frombuffer(ids, words.dtype).tolist() for ids in found] == [whole(t)[:-1] for t in texts]
    assert words.of_texts([]) == []


def test_words_in_use_stay_in_a_full_memory(monkeypatch):
    encoded = []
    found = tokens.WordIds.found
    monkeypatch.setattr(tokens.WordIds, "found", lambda self, word: encoded.append(word) or found(self, word))
    words = tokens.WordIds(PATH, most=40)
    for i in range(20):
        words.of_texts([b"common words " + b" ".join(b"rare%d" % n for n in range(10 * i, 10 * i + 10))] * 2)
        assert len(words) <= 40
    assert len(encoded) == len(set(encoded)) == 202


def test_hilbert_neighbours_are_neighbours():
    for dims, bits in ((2, 4), (3, 3), (4, 2)):
        cells = np.array(np.meshgrid(*[np.arange(1 << bits)] * dims)).reshape(dims, -1).T
        keys = curve_packing.hilbert_keys(cells, bits)
        assert sorted(keys.tolist()) == list(range(len(cells)))
        assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_packed_sequences_hold_each_id_once(spark, whole):
    rows = documents()
    got = curve_packing.pack_along_curve(spark.createDataFrame(rows, SCHEMA), PATH, 2, length=256).collect()
    ids = defaultdict(list)
    for r in sorted(got, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == len(ids[r["doc_id"]]) and r["length"] == len(r["ids"]) // 4
        ids[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert ids == {r[0]: whole(r[1]) for r in rows}
    at = 0
    for r in sorted(got, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["sequence_id"] * 256 + r["offset"] == at and r["offset"] + r["length"] <= 256
        at += r["length"]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert curve_packing.pack_along_curve(empty, PATH, 2).collect() == []


def test_simple8b_round_trip():
    rng = np.random.default_rng(1)
    for n in (0, 1, 127, 128, 129, 5000):
        for most in (1, 2, 300, 49_408, (1 << 32) - 1):
            ids = rng.integers(0, most, n, endpoint=True)
            ids[rng.random(n) < 0.3] = 0
            words, ends = simple8b.encode(ids)
            assert simple8b.decode(words, ends, n).tolist() == ids.tolist()


def test_token_files_are_read_back_in_order(spark, whole, monkeypatch):
    monkeypatch.setattr(simple8b, "SEGMENT", 500)
    rows = documents() + [(None, "no id", None, None, None, None)]
    path = run_folder(spark, "token-test")
    simple8b.write_token_files(spark.createDataFrame(rows, SCHEMA), path, PATH, 2)
    got = sorted(simple8b.read_token_files(spark, path).collect(), key=lambda r: r["start"])
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r["doc_id"] for r in got] == [r[0] for r in want]
    at = 0
    for r, w in zip(got, want):
        assert r["start"] == at and np.frombuffer(r["ids"], "<u4").tolist() == whole(w[1])
        at += len(r["ids"]) // 4
    path = run_folder(spark, "token-test")
    simple8b.write_token_files(spark.createDataFrame([], SCHEMA), path, PATH, 2)
    assert simple8b.read_token_files(spark, path).collect() == []
