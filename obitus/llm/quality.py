"""Quality of texts by attention-based multiple-instance learning."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obitus.llm.codepoints import chunks
from obitus.llm.stages import stored

#: Characters of a passage, and widths of its encoding and of the attention.
PASSAGE_CHARS, HIDDEN, GATES = 512, 16, 8
#: Kinds of characters, hashed pairs of kinds, hashed words and hashed pairs of
#: words, whose shares describe a passage.
KINDS, PAIRS, WORDS, WORD_PAIRS = 40, 32, 256, 128
FEATURES = KINDS + PAIRS + WORDS + WORD_PAIRS + 1
ODD = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Kind of each code point: letters by case, digits, spaces, each ASCII sign by itself."""
    def kind(k: int) -> int:
        c = chr(k)
        if c.isalpha():
            return 1 if c.isupper() else 0
        if c.isdigit() or k == 0:
            return 2 if k else 39
        if c.isspace():
            return 4 if c == "\n" else 3
        return 5 + (k - 33 if k < 48 else k - 43 if k < 65 else k - 69 if k < 97 else k - 95) % 33 if 32 < k < 127 else 38

    return np.array([kind(k) for k in range(0x30000)], np.uint8)


def _hashed_words(points: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of letters starts, and its 64-bit hash; A-Z count as lower case."""
    at = np.flatnonzero(kinds <= 1)
    first = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    inside = np.arange(len(at)) - np.repeat(first, np.diff(np.append(first, len(at))))
    letters = points[at].astype(np.uint64)
    letters += np.uint64(32) * (letters < 91)
    mixed = (letters + (inside.astype(np.uint64) << np.uint64(21))) * ODD
    mixed = (mixed ^ (mixed >> np.uint64(29))) * ODD
    return at[first], np.add.reduceat(mixed, first) * ODD if len(first) else mixed


def passages(points: np.ndarray, cuts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and the bounds of each text's passages."""
    counts = -(-np.diff(cuts) // PASSAGE_CHARS)
    bounds = np.concatenate([[0], np.cumsum(counts)])
    inside = np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)
    starts = np.repeat(cuts[:-1], counts) + inside * PASSAGE_CHARS
    lengths = np.diff(np.concatenate([starts, [len(points)]]))
    which = np.repeat(np.arange(len(starts)), lengths)
    kinds = _kinds()[np.minimum(points, 0x2FFFF)].astype(np.int64)
    pairs = (np.concatenate([[39], kinds[:-1]]) * 31 + kinds * 17) % PAIRS
    starts_of_words, words = _hashed_words(points, kinds)
    owner = which[starts_of_words]
    after = (words ^ (words >> np.uint64(31))) + np.append(np.zeros(1, np.uint64), words)[: len(words)] * np.uint64(3)
    top = lambda hashed, n: ((hashed * ODD) >> np.uint64(48)).astype(np.int64) % n
    counted = ((which, kinds, KINDS), (which, pairs, PAIRS), (owner, top(words, WORDS), WORDS), (owner, top(after, WORD_PAIRS), WORD_PAIRS))
    features = np.empty((len(starts), FEATURES), np.float32)
    features[:, -1] = lengths / PASSAGE_CHARS
    column = 0
    for of, x, n in counted:
        seen = np.bincount(of * n + x, minlength=len(starts) * n).reshape(-1, n)
        features[:, column : column + n] = seen / np.maximum(seen.sum(axis=1, keepdims=True), 1)
        column += n
    return np.sqrt(features), bounds


def _forward(w: dict, x: np.ndarray, bounds: np.ndarray) -> dict:
    """Encode passages, weigh them by gated attention and score the mean."""
    h = np.tanh(x @ w["encode"].astype(np.float32) + w["shift"])
    t, s = np.tanh(h @ w["tanh"]), 1 / (1 + np.exp(-(h @ w["gate"])))
    e = (t * s) @ w["weigh"]
    of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    a = np.exp(e - np.maximum.reduceat(e, bounds[:-1])[of])
    a /= np.add.reduceat(a, bounds[:-1])[of]
    z = np.add.reduceat(a[:, None] * h, bounds[:-1])
    return {"h": h, "t": t, "s": s, "a": a, "z": z, "of": of, "p": 1 / (1 + np.exp(-(z @ w["out"] + w["bias"])))}


def fit_attention(x: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = 400, rate: float = 0.02) -> dict:
    """Learn all weights from document labels by Adam on the cross-entropy."""
    rng = np.random.default_rng(0)
    shapes = {"encode": (FEATURES, HIDDEN), "tanh": (HIDDEN, GATES), "gate": (HIDDEN, GATES), "weigh": (GATES,), "out": (HIDDEN,)}
    w = {k: rng.normal(0, 0.3, v) for k, v in shapes.items()} | {"shift": np.zeros(HIDDEN), "bias": np.zeros(())}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1 if len(labels) else 1):
        f = _forward(w, x, bounds)
        d = (f["p"] - labels) / len(labels)
        dz = d[:, None] * w["out"]
        along = (f["h"] * dz[f["of"]]).sum(axis=1)
        de = f["a"] * (along - np.add.reduceat(f["a"] * along, bounds[:-1])[f["of"]])
        du = de[:, None] * w["weigh"]
        dt, ds = du * f["s"] * (1 - f["t"] ** 2), du * f["t"] * f["s"] * (1 - f["s"])
        dh = f["a"][:, None] * dz[f["of"]] + dt @ w["tanh"].T + ds @ w["gate"].T
        dx = dh * (1 - f["h"] ** 2)
        grads = {
            "encode": x.T @ dx.astype(np.float32), "shift": dx.sum(axis=0), "tanh": f["h"].T @ dt, "gate": f["h"].T @ ds,
            "weigh": (f["t"] * f["s"]).T @ de, "out": f["z"].T @ d, "bias": d.sum(),
        }
        for k, g in grads.items():
            g = g + 1e-5 * w[k]
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] = w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)
    return w


def learn_quality(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
    max_documents: int = 4000, max_passages: int = 50_000,
) -> dict:
    """Fit the model on at most ``max_documents`` labelled documents, those
    whose ids have the smallest hashes.  Where they have more than
    ``max_passages`` passages together, the longest are left out.  Labels that
    are null are left out; of several labels of one id the highest counts.
    Without labels all scores are near 0.5."""
    chosen = labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id"))
    chosen = chosen.agg(F.max(label_col).cast("double").alias("label")).orderBy(F.xxhash64("id"), "id").limit(max_documents)
    texts = docs.select(F.col(id_col).alias("id"), F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "id")

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for part in chunks(batch["text"].to_pylist()):
                x, bounds = passages(*part)
                rows = [x[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                label = batch["label"].slice(row, len(rows))
                yield pa.RecordBatch.from_arrays([label, pa.array(np.diff(bounds)), pa.array(rows, pa.binary())], names=["label", "size", "x"])
                row += len(rows)

    encoded = texts.select("label", "text").mapInArrow(encode, "label double, size long, x binary")
    encoded = stored(encoded.withColumn("row", F.monotonically_increasing_id()), "passages")
    so_far = F.sum("size").over(Window.orderBy("size", "row").rowsBetween(Window.unboundedPreceding, 0))
    kept = encoded.select("row", so_far.alias("so_far")).filter(F.col("so_far") <= max_passages).select("row")
    rows = encoded.join(F.broadcast(kept), "row").orderBy("row").select("label", "x").collect()
    x = [np.frombuffer(r.x, np.float32).reshape(-1, FEATURES) for r in rows]
    bounds = np.concatenate([[0], np.cumsum([len(p) for p in x])]).astype(int)
    return fit_attention(np.vstack([*x, np.zeros((0, FEATURES), np.float32)]), bounds, np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: dict, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Score every whole ``text``: ``columns`` with ``score`` (0 to 1) and
    ``predicted`` (1 from 0.5).  Null texts count as empty ones, which are one
    empty passage.  Repeated rows are kept."""
    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_forward(model, *passages(*part))["p"] for part in chunks(batch["_text"].to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(np.concatenate([[], *found]))], names=[*columns, "score"])

    texts = docs.select(*columns, F.col("text").cast("string").alias("_text"))
    fields = "".join(f"`{c}` {t}, " for c, t in texts.dtypes[:-1])
    return texts.mapInArrow(score, f"{fields}score double").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
