"""Token pieces against the tokenizer itself, and packings against their bounds."""

import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from obitus.llm import packing, word_tokens
from obitus.llm.packing import best_fit_decreasing, fewest_sequences, pack_sequences, token_pieces


@pytest.fixture(scope="module")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names the folder of the tokenizer files")
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_pieces_hold_the_tokenizers_ids(spark, tokenizer_file):
    texts = ["One, two;\tthree\n\nfour's  5678 ", None, "", " ", "É é <|endoftext|>x<|ENDOFTEXT|>", "  \x1f a\x1cb\0 \0", "word " * 5000, "x" * 5000,
             "One, two;\tthree\n\nfour's  5678 "]
    docs = spark.createDataFrame([(k // 2, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = token_pieces(docs, tokenizer_file, capacity=64, end=7).orderBy("doc_id", "piece").collect()
    model = Tokenizer.from_file(tokenizer_file)
    for doc_id in range(5):
        mine = [r for r in rows if r.doc_id == doc_id]
        assert all(r.start == 64 * r.piece and r.length * 4 == len(r.ids) for r in mine)
        assert sum(r.length < 64 for r in mine) <= 2
        want = [[*model.encode(t or "", add_special_tokens=False).ids, 7] for t in texts[2 * doc_id : 2 * doc_id + 2]]
        cut = sorted((start, ids[start : start + 64]) for ids in want for start in range(0, len(ids), 64))
        assert sorted((r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in mine) == cut


def test_new_words_are_encoded_together(monkeypatch, tokenizer_file):
    encoded = []

    class Counting:
        def __init__(self, tokenizer):
            self.__dict__["own"] = tokenizer

        def __getattr__(self, name):
            return getattr(self.own, name)

        def __setattr__(self, name, value):
            setattr(self.own, name, value)

        def encode_batch_fast(self, texts, **options):
            encoded.extend(texts)
            return self.own.encode_batch_fast(texts, **options)

        @classmethod
        def from_str(cls, text):
            return cls(Tokenizer.from_str(text))

    monkeypatch.setattr(packing, "Tokenizer", Counting)
    with open(tokenizer_file, encoding="utf-8") as file:
        words = packing._word_tokens.__wrapped__(file.read())
    encoded.clear()
    texts = [[f"Wörd{k}," for k in range(1000)], ["", "\t", "Wörd1,"]]
    found, model = words.of(texts), Tokenizer.from_file(tokenizer_file)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [model.encode(" ".join(t), add_special_tokens=False).ids for t in texts]
    assert len(encoded) < 10


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(word_tokens, "HELD_CHARS", 3)
    words = word_tokens.WordTokens(lambda new: [word.upper().encode() for word in new])
    assert [words.of([["ab", "cd"], [], ["ab"]]) for _ in range(3)] == [[b"ABCD", b"", b"AB"]] * 3
    assert words.chars == 4


def test_words_met_again_are_not_forgotten():
    encoded = []
    words = word_tokens.WordTokens(lambda new: encoded.extend(new) or [word.encode() for word in new], 40)
    for k in range(100, 200):
        assert words.of([["often", f"rare{k}"]]) == [f"oftenrare{k}".encode()]
        assert len(words.known) + len(words.earlier) < 10
    assert encoded.count("often") == 1 and len(encoded) == 101


def check_packing(lengths, sequence, offset, capacity):
    for k in np.unique(sequence):
        inside = np.argsort(offset[sequence == k])
        ends = np.cumsum(lengths[sequence == k][inside])
        assert offset[sequence == k][inside].tolist() == [0, *ends[:-1]]
        assert ends[-1] <= capacity


def test_best_fit_and_its_bound():
    draw = np.random.default_rng(1)
    for high in (12, 40, 100):
        lengths = draw.integers(1, high, 300, endpoint=True)
        sequence, offset, left = best_fit_decreasing(lengths, 100)
        check_packing(lengths, sequence, offset, 100)
        assert left.tolist() == (100 - np.bincount(sequence, lengths)).astype(int).tolist()
        assert -(-lengths.sum() // 100) <= fewest_sequences(lengths, 100) <= len(left)
    assert fewest_sequences(np.full(7, 51), 100) == 7  # no two fit together
    assert fewest_sequences(np.full(7, 34), 100) == 4  # two fit, three don't


def test_exchange_saves_sequences(spark):
    draw = np.random.default_rng(2)
    lengths = np.concatenate([draw.integers(1, 100, 2000, endpoint=True), [100] * 20])
    pieces = spark.createDataFrame([(k // 2, int(n), "x", None) for k, n in enumerate(lengths)], "id long, length long, part string, offset int")
    sequences = {}
    for turns in (0, 4):
        rows = pack_sequences(pieces.drop("offset"), capacity=100, part_pieces=400, turns=turns).toPandas()
        assert sorted(zip(rows.id, rows.length)) == sorted((k // 2, n) for k, n in enumerate(lengths))
        check_packing(rows.length.to_numpy(), rows.sequence_id.to_numpy(), rows.offset.to_numpy(), 100)
        sequences[turns] = rows.sequence_id.nunique()
    assert fewest_sequences(lengths, 100) <= sequences[4] < sequences[0]
    assert sequences[4] <= fewest_sequences(lengths, 100) * 1.02


def test_nothing_to_pack(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack_sequences(token_pieces(docs, tokenizer_file)).count() == 0
