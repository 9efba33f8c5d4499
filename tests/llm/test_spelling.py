"""Spelling variants against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from obitus.llm import spelling
from obitus.llm.text_index import LEFT, RIGHT


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(texts, shortest, least, ratio):
    counts = Counter()
    for text in texts:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            counts[re.sub("[A-Z]", lambda m: m[0].lower(), word)] += 1
    n = {w: c for w, c in counts.items() if len(w) >= shortest and c >= least}
    rows = {}
    for word in n:
        others = sorted((-n[o], o) for o in n if near(word, o))
        form = others[0][1] if others and -others[0][0] >= ratio * n[word] else None
        rows[word] = [form, n[word], len(others), form and n[form]]

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return {(word, form, root(word), *rest) for word, (form, *rest) in rows.items()}


@pytest.mark.parametrize("letters", [1 << 18, 200])
def test_search_finds_each_pair_once(monkeypatch, letters):
    monkeypatch.setattr(spelling, "INDEX_LETTERS", letters)
    draw = random.Random(1)
    words = sorted({"".join(draw.choices("abé", k=draw.randint(1, 7))) for _ in range(400)})
    every, found = np.arange(len(words)), []
    for side in (LEFT, RIGHT):
        a, b = spelling.one_letter_apart(words, every, np.full(len(words), side))
        found += zip(a.tolist(), b.tolist())
    assert sorted(found) == [
        (i, j) for i in every for j in every if i != j and len(words[i]) <= len(words[j]) and near(words[i], words[j])
    ]


@pytest.mark.parametrize("shard_words", [1 << 12, 4])
def test_variants_match_all_pairs(spark, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    draw = random.Random(2)
    bases = ["".join(draw.choices("aeLRçs", k=draw.randint(5, 9))) for _ in range(12)]
    texts = []
    for _ in range(300):  # made-up words with typing errors
        word = list(draw.choices(bases, range(1, 13))[0])
        if draw.random() < 0.3:
            word[draw.randrange(len(word))] = draw.choice(["", "x", "ae"])
        texts.append("".join(word) + draw.choice([" ", "1", ", "]) + draw.choice(bases))
    texts += [None, "", "12 34", texts[0], texts[0], "É" * 3000, "É" * 2999] + ["x " * 5 + "É" * 3000] * 4
    docs = spark.createDataFrame([(t, k % 3) for k, t in enumerate(texts)], "text string, n int")
    rows = spelling.spelling_variants(docs, shortest=5, least=2, ratio=2)
    assert rows.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = [tuple(row) for row in rows.collect()]
    assert len(got) == len(set(got)) and set(got) == expected(texts, 5, 2, 2)
    assert any(row[1] for row in got)


def test_chains_of_forms_end_at_the_last(spark):
    counts = {"abcdefgh": 640, "abcdefg": 160, "abcdefx": 40, "abcdexx": 10, "abcxexx": 2}
    docs = spark.createDataFrame([(f"{word} " * n,) for word, n in counts.items()], "text string")
    roots = {row.word: row.root for row in spelling.spelling_variants(docs, least=1, ratio=4).collect()}
    assert roots == dict.fromkeys(counts, "abcdefgh")


def test_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PART_CHARS", 5)
    text = "word another-one  x éé longestofall"
    assert [w for part in spelling._parts(text) for w in part] == spelling.WORD.findall(text)


def test_no_words(spark):
    docs = spark.createDataFrame([], "text string")
    assert spelling.spelling_variants(docs).count() == 0
