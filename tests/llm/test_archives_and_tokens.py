import glob
import gzip
import os
import random
import struct

import numpy as np
import sentencepiece

from obitus.llm import sentencepiece as pieces
from obitus.llm import word_tokens
from obitus.llm.sentencepiece import encode_texts, load_model, text_encoder
from obitus.llm.warc import archive_pages, archived_pages, members_in_range, payload_digest, read_archive

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_archive_round_trip(spark, tmp_path):
    rng = random.Random(2)
    noise = "".join(chr(rng.randint(32, 0x2FFF)) for _ in range(30_000))
    html = [None, "", "<p>é</p>", "\r\n\r\nWARC/1.1\r\n\0", noise, "<p>é</p>", noise, "x" * (17 << 20), *(noise[:k] for k in range(1, 400, 7))]
    rows = [(k, f"http://a.com/{k}", h, "x") for k, h in enumerate(html)] + [(2, None, "<p>é</p>", "x"), (None, "\n", "<p>é</p>", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    path = str(tmp_path / "archive")
    archive_pages(pages, path)
    data = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in archived_pages(spark, path).collect()]
    first = {}
    for k, h in enumerate(html):
        first.setdefault(h or "", k)
    expected = []
    for k, _, h, _ in rows:
        body = (h or "").encode()
        copy = k is not None and k != first[h or ""]
        expected.append((k, len(body), payload_digest(body), "revisit" if copy else "response", first[h or ""] if copy else None))
    key = lambda r: tuple((x is not None, x) for x in r)
    assert sorted(data, key=key) == sorted(expected, key=key)
    small = read_archive(spark, path, range_bytes=5000)
    assert small.count() == len(rows)
    texts = {r.record_id: bytes(r.payload).decode() for r in small.filter("record_type = 'response'").collect()}
    assert texts["urn:page:4"] == noise
    for file in glob.glob(path + "/part*"):
        gzip.decompress(open(file, "rb").read())
    archive_pages(pages.limit(0), path + "2")
    assert archived_pages(spark, path + "2").count() == 0


def test_damaged_members_are_skipped(tmp_path):
    good = [gzip.compress(b"WARC/1.1\r\n" + bytes([65 + k]) * 50) for k in range(4)]
    (tmp_path / "a").write_bytes(good[0] + b"\x1f\x8b\x08junk" + good[1] + gzip.compress(b"other") + good[2] + good[3][:-12])
    found = list(members_in_range(f"file:{tmp_path}/a", 0, 1 << 20))
    assert [x[-1:] for x in found] == [b"A", b"B", b"C"]


def test_tokens_equal_those_of_the_sentencepiece_library(spark):
    plain = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(6)
    parts = ["the", "The", " ", "  ", "\n", "é", "▁", "\U0001f600", "word", "ing", "<s>", "3.14", "\t", "漢字", "zzz", "ation", ",", "́"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(2000)] + ["", " ", "a" * 50_000, "one two " * 20_000]
    ids = [x.ids if t else [] for x, t in zip(load_model(open(MODEL, "rb").read()).encode_batch(texts, add_special_tokens=False), texts)]
    wrong = [t for t, i in zip(texts, ids) if i != plain.encode(t)]
    assert not wrong, (len(wrong), min(wrong, key=len))
    by_words = text_encoder(open(MODEL, "rb").read())(texts)
    assert [np.frombuffer(x, np.int32).tolist() if t else [] for x, t in zip(by_words, texts)] == ids
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate([*texts[:50], None, ""])], "doc_id long, text string, id int")
    for row in encode_texts(docs, MODEL).collect():
        text = (texts[:50] + [None, ""])[row.doc_id] or ""
        assert row.token_ids == plain.encode(text) and row.n_tokens == len(row.token_ids)
        assert row.restored == (text == plain.decode(row.token_ids))
    assert encode_texts(docs.limit(0), MODEL).count() == 0


def test_a_word_is_encoded_once_whatever_mark_follows(monkeypatch):
    """Zero characters and marks are made up for the test."""
    encoded = []

    class Recorded(word_tokens.WordTokens):
        def __init__(self, encode, held_chars):
            super().__init__(lambda new: encoded.extend(new) or encode(new), held_chars)

    monkeypatch.setattr(pieces, "WordTokens", Recorded)
    model = open(MODEL, "rb").read()
    texts = ["a word, a word.\nA word! word", "", "word;  word\0\0 (word)", "word? é漢字 word▁word ", "  "]
    found = text_encoder.__wrapped__(model)(texts)
    whole = load_model(model).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(x, np.int32).tolist() for x, t in zip(found, texts) if t] == [x.ids for x, t in zip(whole, texts) if t]
    assert len(encoded) == len(set(encoded))
    assert sorted(part.strip(" ") for part in encoded if "word" in part) == ["word"] * 3  # after no, one and two spaces


def field(number, value):
    """A protobuf field: a whole number, a 32-bit fraction or bytes."""
    def varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + varint(n >> 7)

    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def test_unigram_model(spark, tmp_path):
    """A small unigram model made up for the test; pieces may go on after a word's end."""
    scores = {"▁": -3.0, "a": -4.0, "b": -4.5, "c": -5.0, "ab": -5.5, "▁ab": -6.0, "bc": -6.2, "▁a▁b": -6.5, "é": -7.0, "cab": -7.5}
    pieces = [("<unk>", 0.0, 2), *((text, score, 1) for text, score in scores.items())]
    message = b"".join(field(1, field(1, t.encode()) + field(2, s) + field(3, kind)) for t, s, kind in pieces)
    model = message + field(2, field(3, 1)) + field(3, field(1, b"identity") + field(3, 1) + field(4, 0) + field(5, 1))
    (tmp_path / "unigram.model").write_bytes(model)
    plain = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(7)
    texts = ["".join(rng.choices("abcé z", k=rng.randint(0, 12))) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in encode_texts(docs, str(tmp_path / "unigram.model")).collect():
        assert row.token_ids == plain.encode(texts[row.doc_id]), texts[row.doc_id]
