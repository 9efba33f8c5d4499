"""SentencePiece models run by the ``tokenizers`` library."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from obitus.llm.word_tokens import WordTokens

SPACE = "▁"
#: A word with the spaces before it, or spaces at the end of a text.
SPACED_WORD = f"{SPACE}*[^{SPACE}]+|{SPACE}+"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, USER_DEFINED, BYTE = 1, 2, 4, 6
#: Characters encoded at a time, which bounds the memory of a batch, and of words whose ids are held.
BATCH_CHARS, HELD_CHARS = 1 << 20, 1 << 22
#: New parts of texts encoded as one text, and what stands between them there.
TOGETHER, MARK = 256, "\0"


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        if key & 7 == 0:
            yield key >> 3, varint()
            continue
        size = {1: 8, 5: 4}.get(key & 7) or varint()
        yield key >> 3, data[at : at + size]
        at += size


@lru_cache(maxsize=4)
def _pieces(model: bytes) -> tuple[list[tuple[str, float, int]], dict, dict]:
    """Pieces (text, score, type), trainer settings and normaliser settings."""
    pieces, settings = [], {2: {}, 3: {}}
    for number, value in _fields(model):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append((piece.get(1, b"").decode(), struct.unpack("<f", piece.get(2, bytes(4)))[0], piece.get(3, NORMAL)))
        elif number in settings:
            settings[number] |= dict(_fields(value))
    return pieces, settings[2], settings[3]


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Pairs that join into a piece, best piece first."""
    ids = {text: k for k, (text, _, kind) in enumerate(pieces) if kind in (NORMAL, USER_DEFINED)}
    found = [
        (-pieces[k][1], k, ids[text[:cut]], ids[text[cut:]])
        for text, k in ids.items()
        for cut in range(1, len(text))
        if text[:cut] in ids and text[cut:] in ids
    ]
    return [(pieces[a][0], pieces[b][0]) for _, _, a, b in sorted(found)]


@lru_cache(maxsize=4)
def load_model(model: bytes) -> Tokenizer:
    """Build a tokenizer from the bytes of a SentencePiece model file: its
    normaliser, space marker, scores and byte fallback."""
    pieces, trainer, normaliser = _pieces(model)
    unknown = next(k for k, (_, _, kind) in enumerate(pieces) if kind == UNKNOWN)
    fallback = bool(trainer.get(35, 0))
    if trainer.get(3, UNIGRAM) == UNIGRAM:
        backend = models.Unigram([(text, score) for text, score, _ in pieces], unknown, fallback)
    elif trainer[3] == BPE:
        backend = models.BPE(
            {text: k for k, (text, _, _) in enumerate(pieces)}, _merges(pieces),
            unk_token=pieces[unknown][0], fuse_unk=True, byte_fallback=fallback,
        )
    else:
        raise ValueError("only unigram and BPE models are supported")
    steps = [normalizers.Precompiled(normaliser[2])] if normaliser.get(2) else []
    if normaliser.get(4, 1):
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if normaliser.get(3, 1):
        steps.append(normalizers.Prepend(SPACE))
    tokenizer = Tokenizer(backend)
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in text.lstrip(SPACE) for text, _, _ in pieces):  # no piece goes on after a word's end
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(SPACED_WORD), "isolated")
    strip = [decoders.Strip(" ", 1, 0)] if normaliser.get(3, 1) else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


def _joined_bytes(model: bytes) -> np.ndarray:
    """Whether a text must stay whole between two bytes, by 256 times the first plus
    the second.

    Where no piece holds both characters, each side has the same tokens alone.
    Unknown characters form one token together, and equal sums of a unigram model
    may round differently, so such models part words only.
    """
    pieces, trainer, _ = _pieces(model)
    joined = np.zeros((256, 256), bool)
    for text, _, kind in pieces:
        if kind != BYTE:
            data = np.frombuffer(text.replace(SPACE, " ").encode(), np.uint8)
            joined[data[:-1], data[1:]] = True
    joined[:, 0x80:0xC0] = True  # within a character
    if trainer.get(3, UNIGRAM) != BPE or not trainer.get(35, 0) or sum(kind == BYTE for _, _, kind in pieces) < 256:
        joined[:, np.arange(256) != ord(" ")] = True
        joined[ord(" ")] = True
    return joined.ravel()


def _parts(texts: list[str], joined: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """Parts of all texts that can be encoded alone, and the number of parts before
    each text and after the last."""
    _, offsets, buffer = pa.array(texts, pa.string()).buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1)
    data = np.frombuffer(buffer or b"", np.uint8, bounds[-1])
    apart = np.ones(len(data) + 1, bool)  # before each byte and after the last
    apart[1:-1] = ~joined[data[:-1].astype(np.uint16) * 256 + data[1:]]
    apart[bounds] = True
    cuts = np.flatnonzero(apart).astype(np.int32)
    return pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), buffer), np.searchsorted(cuts, bounds)


def _part_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], list[bytes]]:
    """A function from parts of texts, with plain spaces, to their token ids."""
    one_by_one, marked = Tokenizer(tokenizer.model), Tokenizer(tokenizer.model)
    marked.pre_tokenizer = pre_tokenizers.Split(MARK, "isolated")
    mark = one_by_one.encode(MARK, add_special_tokens=False).ids

    def together(parts: list[str]) -> list[bytes]:
        # One text of many parts costs much less than many texts.
        ids = np.array(marked.encode_batch_fast([MARK.join(parts).replace(" ", SPACE)], add_special_tokens=False)[0].ids, np.int32)
        cuts = (4 * np.flatnonzero(ids == mark[0])).tolist() if len(mark) == 1 else []
        if len(cuts) == len(parts) - 1:
            data = ids.tobytes()
            return [data[start + 4 : stop] for start, stop in pairwise([-4, *cuts, len(data)])]
        return _encoded(one_by_one, [part.replace(" ", SPACE) for part in parts])

    return lambda parts: [ids for k in range(0, len(parts), TOGETHER) for ids in together(parts[k : k + TOGETHER])]


def _encoded(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [np.array(found.ids, np.int32).tobytes() for found in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=4)
def text_encoder(model: bytes) -> Callable[[list[str]], list[bytes]]:
    """A function from texts to their token ids, as 32-bit numbers.

    Where no piece goes on after a word's end and the normaliser only marks
    spaces, texts are cut where no piece can span, and each different part is
    encoded once; otherwise whole texts are encoded.
    """
    tokenizer, (_, _, normaliser) = load_model(model), _pieces(model)

    if tokenizer.pre_tokenizer is None or normaliser.get(2) or normaliser.get(4, 1):
        return lambda texts: _encoded(tokenizer, texts)
    held, joined, first = WordTokens(_part_encoder(tokenizer), HELD_CHARS), _joined_bytes(model), " " if normaliser.get(3, 1) else ""

    def by_parts(texts: list[str]) -> list[bytes]:
        parts, bounds = _parts([first + text.replace(SPACE, " ") for text in texts], joined)
        different = parts.dictionary_encode()
        ids = pa.array(held.of_each(different.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.binary()).take(different.indices)
        _, offsets, data = ids.buffers()
        ends, data = np.frombuffer(offsets, np.int32, len(ids) + 1)[bounds].tolist(), memoryview(data or b"")
        return [bytes(data[start:stop]) for start, stop in pairwise(ends)]

    return by_parts


def decode_tokens(tokenizer: Tokenizer, pieces: list[str], ids: list[int]) -> str:
    """The text of token ids.  Joining ``pieces`` (see ``piece_texts``) costs much
    less than the library's decoder, which is left with bytes that form no text."""
    text = "".join([pieces[k] for k in ids])
    try:
        text = text.encode("utf-8", "surrogateescape").decode()
    except UnicodeDecodeError:
        return tokenizer.decode(ids, skip_special_tokens=False)
    return text[1:] if text[:1] == " " and pieces[-1] == " " else text


def piece_texts(model: bytes) -> list[str]:
    """Text of each piece with plain spaces; at the end a space if the model puts
    one before each text.  Bytes beyond ASCII stand as escaped surrogates, so that
    several can join into a character."""
    pieces, _, normaliser = _pieces(model)
    texts = [
        bytes([int(text[1:-1], 16)]).decode("ascii", "surrogateescape") if kind == BYTE else text.replace(SPACE, " ")
        for text, _, kind in pieces
    ]
    return [*texts, " " if normaliser.get(3, 1) else ""]


def encode_texts(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts with a SentencePiece model and decode them again.

    Returns one row per input row: ``id_col``, ``token_ids``, ``n_tokens`` and
    ``restored`` (decoding gives the text back; the model's normaliser may
    change it).  Null and empty texts have no tokens.  Repeated rows are kept,
    other columns ignored.  ``model_file`` is read once, where this is called;
    tasks get its content.
    """
    with open(model_file, "rb") as file:
        model = file.read()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        tokenizer, pieces, ids_of = load_model(model), piece_texts(model), text_encoder(model)
        for batch in batches:
            texts, start = batch["text"].to_pylist(), 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end]) <= BATCH_CHARS):
                    size += len(texts[end])
                    end += 1
                part = texts[start:end]
                ids = [np.frombuffer(found if text else b"", np.int32) for found, text in zip(ids_of(part), part, strict=True)]
                same = [decode_tokens(tokenizer, pieces, x.tolist()) == text for x, text in zip(ids, part, strict=True)]
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"][start:end], pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))), pa.array(same)],
                    names=["id", "token_ids", "restored"],
                )
                start = end

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    encoded = texts.mapInArrow(encode, f"id {kind}, token_ids array<int>, restored boolean")
    return encoded.select(F.col("id").alias(id_col), "token_ids", F.size("token_ids").alias("n_tokens"), "restored")
