import numpy as np
import xxhash
from pyspark.sql import types as T

from obitus.llm.graph import components
from obitus.llm.simhash import fingerprint, join_close, near_duplicate_texts
from obitus.llm.vectors import near_duplicate_vectors

VECTORS = "vec_id long, embedding array<float>, label int, links string, component long"


def smallest_reachable(ids, linked):
    """Component of each position by repeated relaxation over all pairs."""
    low = list(ids)
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            if low[i] != low[j]:
                low[i] = low[j] = min(low[i], low[j])
                changed = True
    return low


def test_components_of_a_chain_a_star_and_a_ring(spark):
    chain = [(k, k + 1) for k in range(1, 40)]
    star = [(100, k) for k in range(101, 160)]
    ring = [(200 + k, 200 + (k + 1) % 9) for k in range(9)]
    links = spark.createDataFrame(chain + star + ring + [(7, 7), (2, 1)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {n: n // 100 * 100 or 1 for pair in chain + star + ring for n in pair if n not in (1, 100, 200)}
    assert components(links.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 16))
    near = centres[rng.integers(0, 12, 260)] + rng.standard_normal((260, 16)) * rng.choice([0.05, 0.25, 0.4], (260, 1))
    rows = [(k, x.astype("float32").tolist(), int(k % 3), "x", 1) for k, x in enumerate(near)]
    rows += [(300 + k, rows[5][1], rows[5][3 - 1], "x", 1) for k in range(30)]  # copies
    inf, nan = float("inf"), float("nan")
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [nan] * 16, 1), (403, [inf] * 16, 1), (404, [], 1),
           (405, [None] + [1.0] * 15, 1), (406, rows[5][1], None), (None, rows[5][1], rows[5][2]), (407, [1.0, 2.0], 1)]
    frame = spark.createDataFrame(rows + [(*o, None, None) for o in odd], VECTORS)
    got = {r.vec_id: r for r in near_duplicate_vectors(frame, recall=0.999999, block_rows=16).collect()}
    assert len(got) == len(rows) + len(odd)
    unit = np.array([r[1] for r in rows], float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    expected = smallest_reachable([r[0] for r in rows], np.argwhere(linked).tolist())
    assert [got[r[0]].n_links for r in rows] == linked.sum(axis=1).tolist()
    assert [got[r[0]].component_id for r in rows] == expected
    assert all(got[o[0]].n_links == 0 and got[o[0]].component_id == o[0] and got[o[0]].kept for o in odd)
    assert near_duplicate_vectors(frame.limit(0)).count() == 0


def test_fingerprint_matches_its_definition():
    def plain(text):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
        shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    for text in ("", " \n ", "One", "ÉCOLE Two three", "a b c d", "x y  z\tq a b c É " * 30):
        assert fingerprint(text) == plain(text)
    assert fingerprint(None) == 0
    assert fingerprint("word " * 200_000) == fingerprint("word word word word")


def test_index_finds_every_close_pair():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, *(base ^ (np.uint64(1) << rng.integers(0, 64, 40, dtype=np.uint64)) for _ in range(60))]))
    prints = np.unique(np.concatenate([prints, rng.integers(0, 2**10, 900, dtype=np.uint64)]))
    rng.shuffle(prints)
    starts = np.array([0, 1, 40, 700, len(prints)])
    roots = join_close(prints, starts, 2)
    for a, b in zip(starts[:-1], starts[1:]):
        close = np.bitwise_count(prints[a:b, None] ^ prints[a:b]) <= 2
        low = smallest_reachable(range(b - a), np.argwhere(close).tolist())
        same = {(low[i], int(roots[a + i])) for i in range(b - a)}
        assert len(same) == len({x for x, _ in same}) == len({y for _, y in same})


def test_texts_match_brute_force(spark):
    rng = np.random.default_rng(7)
    words = [f"w{k}" for k in range(500)]
    texts = [" ".join(rng.choice(words, 150)) for _ in range(40)]
    for k in range(80):  # near copies, some of them copies of copies
        copy = texts[k].split()
        copy[rng.integers(0, len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[3]] * 40 + [None, "", " \n", "one", "one two"]
    rows = [(int(i), t, "x", "y") for i, t in zip(rng.permutation(len(texts)), texts, strict=True)]
    schema = T.StructType.fromDDL("doc_id long, text string, fingerprint string, component_id string")
    frame = spark.createDataFrame(rows, schema)
    prints = [fingerprint(t) for _, t, _, _ in rows]
    linked = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = smallest_reachable([r[0] for r in rows], linked)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicate_texts(frame, block_rows=8).collect()}
    assert got == {r[0]: (f"{p:016x}", c) for r, p, c in zip(rows, prints, expected, strict=True)}
    assert len(set(expected)) < len(rows) - 60
    nameless = spark.createDataFrame([(None, "a b"), (4, "a b"), (None, "c d e"), (4, "a b")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in near_duplicate_texts(nameless).collect()) == [(0, 0), (0, 4), (4, 4), (4, 4)]
    assert near_duplicate_texts(frame.limit(0)).count() == 0


def test_default_setting_finds_nearly_all_pairs_at_the_threshold(spark):
    rng = np.random.default_rng(7)
    first, other = rng.normal(size=(2, 1000, 64))
    first /= np.linalg.norm(first, axis=1, keepdims=True)
    other -= (other * first).sum(axis=1, keepdims=True) * first
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    second = 0.931 * first + np.sqrt(1 - 0.931**2) * other
    rows = [(k, "a", v.tolist()) for k, v in enumerate(np.vstack([first, second]))]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, label string, embedding array<double>"))
    assert found.filter("vec_id >= 1000 and component_id = vec_id - 1000").count() >= 990
