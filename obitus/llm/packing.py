"""Texts as token ids, packed into training sequences of fixed capacity."""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, normalizers

from obitus.llm.stages import stored, unused_name
from obitus.llm.word_tokens import WordTokens

#: Texts encoded at a time hold about so many characters.
BATCH_CHARS = 1 << 22
#: New words encoded as one text, and what stands between them there.
TOGETHER, MARK = 256, "\0"
#: Pieces that one task packs at a time.
PART_PIECES = 1 << 14


def _words(text: str) -> list[str]:
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=2)
def _word_tokens(tokenizer: str) -> WordTokens:
    """Ids of the words of a tokenizer, given as the text of its file."""
    model, plain = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
    plain.normalizer = normalizers.Sequence([])
    normalize = (model.normalizer or plain.normalizer).normalize_str
    special = {form for token in model.get_added_tokens_decoder().values() for form in (token.content, normalize(token.content))}
    mark = plain.encode(MARK, add_special_tokens=False).ids

    def together(words: list[str]) -> list[bytes]:
        # Normalising and encoding many words as one text costs much less than one by one.
        text = f" {MARK} ".join(words)
        normal = normalize(text)
        if len(mark) == 1 and not any(token in text or token in normal for token in special):
            ids = np.array(plain.encode_batch_fast([normal], add_special_tokens=False)[0].ids, np.uint32)
            cuts = (4 * np.flatnonzero(ids == mark[0])).tolist()
            if len(cuts) == len(words) - 1:
                data = ids.tobytes()
                return [data[start + 4 : stop] for start, stop in pairwise([-4, *cuts, len(data)])]
        return [array("I", one.ids).tobytes() for one in model.encode_batch_fast(words, add_special_tokens=False)]

    def encode(words: list[str]) -> list[bytes]:
        return [ids for k in range(0, len(words), TOGETHER) for ids in together(words[k : k + TOGETHER])]

    probe = "It's a 2nd,\n'odd'  probe. "
    if b"".join(encode(_words(probe))) != encode([probe])[0]:
        raise ValueError("the tokenizer must treat words between spaces alone")
    return WordTokens(encode)


def token_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int = 2048, end: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of whole texts, cut into pieces of at most ``capacity``.

    Each text's ids are followed by the id ``end``, so a null or empty text is
    that id alone.  Returns one row per piece: ``id_col``, ``piece`` (from 0),
    ``start`` (ids of the text before it), ``length`` and ``ids``, the ids as
    little-endian unsigned 32-bit numbers.  Only the last piece of a text may be
    shorter than ``capacity``.  Repeated rows are kept, other columns ignored.

    The tokenizer must drop white space between words, so that each word has the
    same ids in every text.  Its file is read once, where this is called.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    last = array("I", [end]).tobytes()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(tokenizer)
        for batch in batches:
            texts, at = batch["text"].to_pylist(), 0
            while at < len(texts):
                upto, size = at, 0
                while upto < len(texts) and (upto == at or size < BATCH_CHARS):
                    size += len(texts[upto])
                    upto += 1
                owner, number, ids = [], [], []
                for row, found in enumerate(words.of([_words(text) for text in texts[at:upto]]), at):
                    whole = found + last
                    cut = [whole[k : k + 4 * capacity] for k in range(0, len(whole), 4 * capacity)]
                    owner += [row] * len(cut)
                    number += range(len(cut))
                    ids += cut
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(owner)), pa.array(number, pa.int32()), pa.array(ids, pa.binary())], ["id", "piece", "ids"]
                )
                at = upto

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"id {kind}, piece int, ids binary").select(
        F.col("id").alias(id_col), "piece", (F.col("piece").cast("long") * capacity).alias("start"),
        (F.octet_length("ids") / 4).cast("long").alias("length"), "ids",
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place lengths, longest first, where they leave the least room.

    Returns the sequence and the offset of each length, and the room left in
    each sequence.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    left: list[int] = []
    for k in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[k])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = capacity, len(left)
            left.append(capacity)
        sequence[k], offset[k] = at, capacity - room
        left[at] = room = room - length
        if room:
            by_room[room].append(at)
            rooms |= 1 << room
    return sequence, offset, np.array(left, np.int64)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of the lengths can go below.

    A dual-feasible function gives lengths that fit one sequence values that sum
    to 1 at most, so the values of all lengths sum to a lower bound.  The best of
    two families counts: one raises lengths beyond ``capacity`` - e to a whole
    sequence and drops those below e; the other rounds lengths down to k-ths.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    tokens = np.concatenate([[0], np.cumsum(counts * sizes)])
    pieces = np.concatenate([[0], np.cumsum(counts)])
    e = np.arange(capacity // 2 + 1)
    raised = (pieces[-1] - pieces[capacity - e + 1]) * capacity + tokens[capacity - e + 1] - tokens[e]
    best = -(-int(raised.max()) // capacity)
    for k in range(1, 21):
        scaled = (k + 1) * sizes
        values = np.where(scaled % capacity == 0, k * sizes, scaled // capacity * capacity)
        best = max(best, -(-int((values * counts).sum()) // (k * capacity)))
    return best


def _packed(pieces: DataFrame, length_col: str, capacity: int, parts: int, turn: int, names: list[str]) -> DataFrame:
    """Pack the pieces of each of ``parts`` random parts by themselves.

    Adds the sequence's number, the offset and whether the piece should be dealt
    anew: it lies in the emptiest sequence of its part, or in any with room if
    the part has more sequences than its lower bound.
    """
    part, sequence_name, offset_name, again_name = names

    def pack(table: pa.Table) -> pa.Table:
        lengths = table[length_col].to_numpy()
        sequence, offset, left = best_fit_decreasing(lengths, capacity)
        again = left == left.max()
        again &= np.cumsum(again) == 1
        if len(left) > fewest_sequences(lengths, capacity):
            again |= left > 0
        first = (turn << 58) + (table[part][0].as_py() << 32)
        for name, values in (sequence_name, first + sequence), (offset_name, offset), (again_name, again[sequence]):
            table = table.append_column(name, pa.array(values))
        return table.drop_columns([part])

    dealt = pieces.withColumn(part, F.pmod(F.xxhash64(F.lit(turn), F.monotonically_increasing_id()), F.lit(parts)))
    added = [T.StructField(sequence_name, T.LongType()), T.StructField(offset_name, T.LongType()), T.StructField(again_name, T.BooleanType())]
    return dealt.groupBy(part).applyInArrow(pack, T.StructType([*pieces.schema.fields, *added]))


def pack_sequences(pieces: DataFrame, length_col: str = "length", capacity: int = 2048, part_pieces: int = PART_PIECES, turns: int = 4) -> DataFrame:
    """Put pieces into as few sequences of ``capacity`` as it can.

    ``length_col`` (long) lies between 1 and ``capacity``.  Returns all rows and
    columns of ``pieces``, which must have different names, with ``sequence_id``
    and ``offset`` (the pieces of a sequence lie there without gaps from 0).

    Parts of about ``part_pieces`` pieces are packed by best-fit decreasing.  A
    lower bound shows which parts can't do with fewer sequences.  The others
    exchange the pieces of their unfilled sequences and pack them again, together
    with the emptiest sequence of each part, while that saves sequences and for
    ``turns`` turns at most.
    """
    names = [unused_name(pieces, name) for name in ("part", "sequence_id", "offset", "again")]
    sequence, again = names[1], names[3]
    rows, done = stored(pieces, "pieces"), []
    parts = math.ceil(rows.count() / part_pieces)
    packed = stored(_packed(rows, length_col, capacity, max(parts, 1), 0, names), "packed")
    for turn in range(1, turns + 1 if parts > 1 else 1):
        loose = packed.filter(again)
        size, before = loose.agg(F.count("*"), F.countDistinct(sequence)).first()
        retry = _packed(loose.select(*pieces.columns), length_col, capacity, math.ceil(size / part_pieces), turn, names)
        retry = stored(retry, "packed")
        if retry.select(sequence).distinct().count() >= before:
            break
        done.append(packed.filter(~F.col(again)))
        packed = retry
    for other in done:
        packed = packed.unionByName(other)
    return packed.drop(again)
