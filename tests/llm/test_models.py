import itertools
import math
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa

from obitus.llm import language_model
from obitus.llm.languages import best_path, identify_languages, learn_languages
from obitus.llm.quality import learn_quality, score_quality

# invented sentences, three languages
SAMPLES = {
    "en": "the king was there with his brother and they thought that nothing would ever happen to them",
    "fr": "le roi était là avec son frère et ils pensaient que rien ne leur arriverait jamais dans la ville",
    "ru": "король был там со своим братом и они думали что с ними ничего никогда не случится",
}


def test_best_path_beats_all_others():
    rng = np.random.default_rng(1)
    scores, bounds = rng.normal(size=(15, 3)) * 3, np.array([0, 0, 5, 6, 6, 13, 15])
    labels = best_path(scores, bounds, 2.0)
    value = lambda s, path: sum(s[k, p] for k, p in enumerate(path)) - 2.0 * sum(a != b for a, b in zip(path, path[1:]))
    for a, b in zip(bounds[:-1], bounds[1:]):
        best = max(value(scores[a:b], p) for p in itertools.product(range(3), repeat=b - a))
        assert abs(value(scores[a:b], labels[a:b].tolist()) - best) < 1e-9


def test_languages_of_pure_and_mixed_texts(spark):
    learned = [(text, lang) for lang, text in SAMPLES.items()] * 3 + [(None, "en"), ("x", None), ("", "fr")]
    model = learn_languages(spark.createDataFrame(learned, "text string, lang string"))
    mixed = SAMPLES["en"] + ". " + SAMPLES["fr"] + " frère. " + SAMPLES["ru"]
    texts = [SAMPLES["en"][9:60], SAMPLES["fr"][5:60].upper(), SAMPLES["ru"][:20], None, "", "12 + 3 \U0001f600", mixed, "漢字", "the " * 300_000, "\U00030001\U0001e900 1"]
    docs = spark.createDataFrame([(k, t, "zz", "q") for k, t in enumerate(texts)], "doc_id long, text string, lang string, spans string")
    got = {r.doc_id: r for r in identify_languages(docs, model).collect()}
    assert [got[k].lang_pred for k in range(7)] == ["en", "fr", "ru", "und", "und", "und", "fr"]
    assert [s["lang"] for s in got[6].spans] == ["en", "fr", "ru"]
    cut = got[6].spans[1]
    assert mixed[cut.start : cut.stop].startswith("le roi") and mixed[cut.start : cut.stop].endswith("frère")
    assert got[7].lang_pred in SAMPLES and got[8].lang_pred == "en" and got[9].lang_pred in SAMPLES and all(0 <= r.score <= 1 for r in got.values())
    assert identify_languages(docs.limit(0), model).count() == 0
    assert {r.lang_pred for r in identify_languages(docs, learn_languages(docs.limit(0))).collect()} == {"und"}


def test_base_scores_match_their_definition(spark):
    rng = np.random.default_rng(2)
    words = ["the", "The", "ÉTÉ", "été", "a", "of\x00", *(f"w{k}" for k in range(300))]
    texts = ["".join(w + str(rng.choice([" ", "\n", " \t "])) for w in rng.choice(words, rng.integers(0, 60))) for _ in range(150)]
    texts += [None, "", texts[3], texts[3], "unseen words"]
    rows = [(k, t, 1) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key int")
    split = lambda t: [w.lower().decode() for w in (t or "").encode().split()] + ["<end>"]
    counts = Counter(w for k, t, _ in rows if k < 100 for w in split(t))
    total, spread = sum(counts.values()), math.log10(sum(counts.values()) + 0.5 * (len(counts) + 1))
    for frequent in (5, 1 << 16):
        language_model.FREQUENT = frequent
        model = language_model.learn_model(docs.filter("doc_id < 100"))
        for r in language_model.score_texts(docs, model).collect():
            own = split(texts[r.doc_id])
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
            assert abs(r.base_score - sum(math.log10(counts[w] + 0.5) - spread for w in own)) < 1e-6
            assert r.score < 0
    assert language_model.score_texts(docs, language_model.learn_model(docs.limit(0))).count() == len(rows)
    assert language_model.score_texts(docs.limit(0), model).count() == 0


def test_model_learns_from_the_words_before(spark):
    docs = spark.createDataFrame([(k, "one two three four " * 20) for k in range(40)], "doc_id long, text string")
    rows = language_model.score_texts(docs, language_model.learn_model(docs)).collect()
    assert all(r.score > 0.7 * r.base_score for r in rows)


def test_words_before_tell_apart_words_of_one_class(spark):
    # Made-up texts: both last words have one ending and are equally frequent.
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(["red apple", "blue angle"] * 300 + ["red angle", "blue apple"])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, language_model.learn_model(docs.filter("doc_id < 600"))).collect()}
    assert scores[0] > scores[600] + 0.5 and scores[1] > scores[601] + 0.5


def test_words_of_many_texts_take_little_memory():
    texts = pa.array([f"some words {k} of text {k % 7} " * 20 for k in range(8000)] + [None, ""])
    next(language_model._more_tokens(texts))
    tracemalloc.start()
    found = sum(len(words) for words, _, _ in language_model._more_tokens(texts))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == 8000 * 121 + 2
    assert peak < 32 << 20  # tables of 2 MB of text at once took over 80 MB


def test_places_are_read_where_they_lie():
    sent = [np.arange(3 * n, dtype=np.uint16).reshape(-1, 3) + n for n in (5, 1, 4, 2)]
    rows = pa.record_batch({"places": pa.array([None, *(x.tobytes() for x in sent)])})
    for start, stop in (1, 5), (2, 4), (4, 5):
        assert np.array_equal(language_model._sent(rows.slice(start, stop - start)), np.concatenate(sent[start - 1 : stop - 1]))


def test_chances_of_all_outcomes_add_up_to_one():
    rng = np.random.default_rng(4)
    amounts, kinds = rng.integers(1, 900, 200), rng.integers(0, language_model.CLASSES, 200)
    sums = np.bincount(kinds, amounts + 0.5, language_model.CLASSES) + 0.5
    vocabulary = language_model.Vocabulary(np.arange(200), amounts, kinds, sums)
    weights = rng.normal(size=1 << language_model.CELL_BITS)
    places = np.array([(7, 9, k) for k in range(len(vocabulary.sums))], np.uint16)
    row, node, side, cells = vocabulary.decisions(places)
    for scale in (0, 1):
        odds = vocabulary.prior[node] + scale * sum(weights[c] for c in cells)
        chances = np.exp(-np.bincount(row, np.log1p(np.exp(np.where(side, -odds, odds)))))
        assert abs(chances.sum() - 1) < 1e-6
        assert scale or np.allclose(chances, vocabulary.sums / vocabulary.sums.sum(), rtol=1e-4)


def test_quality_learns_from_one_bad_passage(spark):
    rng = np.random.default_rng(3)
    good = lambda n: " ".join(rng.choice(["plain", "words", "follow", "each", "other."], n))
    rows = [(k, good(400) + (" #$% BUY!! " * 40 if k % 2 else "") + good(200), k % 2) for k in range(200)]
    docs = spark.createDataFrame([(k, t, 0.0) for k, t, _ in rows] + [(900, None, 1.0), (901, "", 1.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(k, 1 - bad) for k, _, bad in rows if k < 120] + [(None, 1), (3, None)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(docs, learn_quality(docs, labels)).collect()}
    assert sum(got[k].predicted == 1 - bad for k, _, bad in rows if k >= 120) >= 78
    assert all(0 <= r.score <= 1 for r in got.values()) and len(got) == 202
    assert score_quality(docs, learn_quality(docs, labels.limit(0))).count() == 202


def test_quality_learns_from_wording_alone(spark):
    rng = np.random.default_rng(4)
    kinds = (["river", "stone", "cloud", "grass"], ["cheap", "offer", "bonus", "prize"])  # words of one length
    rows = [(k, " ".join(rng.choice(kinds[k % 2], 150)), 1 - k % 2) for k in range(120)]
    rows += [(500, "river stone " * 200_000, 1), (500, "river stone " * 200_000, 1)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(k, q) for k, _, q in rows if k < 60 or k == 500], "doc_id long, quality int")
    got = [(r.doc_id, r.predicted) for r in score_quality(docs, learn_quality(docs, labels, max_passages=1000)).collect()]
    assert sorted(got) == sorted((k, q) for k, _, q in rows)
