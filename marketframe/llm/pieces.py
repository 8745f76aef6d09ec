"""Subword pieces of a SentencePiece BPE vocabulary, with seeded merge-dropout.

Byte-pair merges join neighbouring symbols, best merge first. With dropout, a candidate merge is skipped for good when a
keyed hash of it falls below the dropout rate, so one text has many segmentations, all of which decode to the same text.
The key is the seed, the word, the place in it and the piece: a rerun gives the same pieces, another seed others.

Characters that the vocabulary lacks become byte pieces, so decoding is exact for every text.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketframe.llm.words import hash_ranges, mix, text_chunks

#: Words remembered by a worker, the length from which a word gets an agenda of its own, and words encoded together.
REMEMBERED, LONG_WORD, TOGETHER = 400_000, 48, 8192

_NONE = np.iinfo(np.int64).max
_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PieceModel:
    """Bytes of each piece, ids of single characters and bytes, and the merges: sorted keys left * size + right."""

    texts: list[bytes]
    characters: dict[int, int]
    byte_ids: np.ndarray
    merge_keys: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray


def load_pieces(path: str) -> PieceModel:
    """Read a BPE model file with byte pieces. Its pieces may hold a space only at their start."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    texts, ids, byte_ids = [b""] * size, {}, np.zeros(256, np.int32)
    for i in range(size):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[1:-1], 16)], texts[i] = i, bytes([int(piece[1:-1], 16)])
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            ids[piece.replace("▁", " ")] = i
    merges = {}
    for piece, i in ids.items():
        texts[i] = piece.encode()
        if " " in piece.lstrip(" "):
            raise ValueError(f"piece {piece!r} has a space inside")
        for cut in range(1, len(piece)):
            left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
            if left is not None and right is not None:
                merges[left * size + right] = i
    keys = np.array(sorted(merges), np.int64)
    ranks = np.empty(size, np.int64)
    ranks[np.argsort([-model.get_score(i) for i in range(size)], kind="stable")] = np.arange(size)
    return PieceModel(texts, {ord(p): i for p, i in ids.items() if len(p) == 1}, byte_ids, keys,
                      np.array([merges[k] for k in keys.tolist()], np.int64), ranks)


def _candidates(model: PieceModel, left, right, word, place, key: np.uint64, dropout: float):
    """Rank and merged piece of neighbouring symbols; _NONE where they don't merge or the merge is dropped."""
    if not len(model.merge_keys):
        return np.full(len(left), _NONE), np.zeros(len(left), np.int64)
    wanted = left * len(model.texts) + right
    at = np.minimum(np.searchsorted(model.merge_keys, wanted), len(model.merge_keys) - 1)
    known = (model.merge_keys[at] == wanted) & (left >= 0) & (right >= 0)
    piece = model.merged[at]
    if dropout > 0:
        draw = mix(word ^ key ^ (place.astype(np.uint64) * _STEP + piece.astype(np.uint64)) * _STEP)
        known &= (draw >> np.uint64(11)).astype(float) >= dropout * 2.0 ** 53
    return np.where(known, model.ranks[piece], _NONE), piece


def _agenda(model: PieceModel, symbols: np.ndarray, word: np.uint64, key: np.uint64, dropout: float) -> np.ndarray:
    """Merges within one long word, best first and leftmost of equals."""
    symbols, n = symbols.tolist(), len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    score = lambda i, j: [x[0] for x in _candidates(model, np.array([symbols[i]]), np.array([symbols[j]]), word, np.array([i]), key, dropout)]
    places = np.arange(n - 1)
    rank, piece = _candidates(model, np.array(symbols[:-1]), np.array(symbols[1:]), word, places, key, dropout)
    agenda = [(int(rank[i]), int(i), symbols[i], symbols[i + 1], int(piece[i])) for i in np.flatnonzero(rank != _NONE)]
    heapq.heapify(agenda)
    gone = [False] * n
    while agenda:
        _, i, left, right, merged = heapq.heappop(agenda)
        j = after[i]
        if gone[i] or j >= n or symbols[i] != left or symbols[j] != right:
            continue
        symbols[i], gone[j], after[i] = merged, True, after[j]
        if after[i] < n:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b < n:
                rank, piece = score(a, b)
                if rank != _NONE:
                    heapq.heappush(agenda, (int(rank), a, symbols[a], symbols[b], int(piece)))
    return np.array([s for s, x in zip(symbols, gone) if not x])


def encode_words(model: PieceModel, words: list[str], seed: int, dropout: float) -> list[bytes]:
    """Piece ids of each word (none empty) as little-endian 32-bit integers. All short words advance together, a merge each."""
    if len(words) > TOGETHER:
        return [x for i in range(0, len(words), TOGETHER) for x in encode_words(model, words[i:i + TOGETHER], seed, dropout)]
    key = mix(np.array([seed & (1 << 64) - 1], np.uint64))[0]
    points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    length = np.array([len(w) for w in words])
    start = np.cumsum(length) - length
    distinct, back = np.unique(points, return_inverse=True)
    # a character without piece is a negative symbol, which never merges
    symbol = np.array([model.characters.get(p, -p - 1) for p in distinct.tolist()], np.int64)[back]
    word = np.repeat(np.arange(len(words)), length)
    place = np.arange(len(points)) - start[word]
    hashes = mix(np.add.reduceat(mix(points.astype(np.uint64) * _STEP + place.astype(np.uint64)), start) + length.astype(np.uint64))

    done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for w in np.flatnonzero(length > LONG_WORD):
        found = _agenda(model, symbol[start[w]:start[w] + length[w]], hashes[w], key, dropout)
        done.append((np.full(len(found), w), np.arange(len(found)), found))
    short = (length <= LONG_WORD)[word]
    word, place, symbol = word[short], place[short], symbol[short]
    # rank and piece of each symbol's merge with its right neighbour; a merge changes only those next to it
    rank, piece = np.full(len(word), _NONE), np.zeros(len(word), np.int64)
    changed = np.arange(len(word))
    while len(word):
        last = np.append(word[1:] != word[:-1], True)
        rank[changed] = _NONE
        changed = changed[~last[changed]]
        rank[changed], piece[changed] = _candidates(model, symbol[changed], symbol[changed + 1], hashes[word[changed]],
                                                    place[changed], key, dropout)
        first = np.flatnonzero(np.concatenate(([True], last[:-1])))
        best = np.minimum.reduceat(rank, first)
        counts = np.diff(np.append(first, len(word)))
        over = np.repeat(best == _NONE, counts)
        done.append((word[over], place[over], symbol[over]))
        hits = np.flatnonzero((rank == np.repeat(best, counts)) & ~over)
        hits = hits[np.concatenate(([True], word[hits][1:] != word[hits][:-1]))] if len(hits) else hits
        symbol[hits] = piece[hits]
        keep = ~over
        keep[hits + 1] = False
        touched = np.zeros(len(word), bool)
        touched[hits] = touched[np.maximum(hits - 1, 0)] = True
        word, place, symbol, rank, piece, touched = (x[keep] for x in (word, place, symbol, rank, piece, touched))
        changed = np.flatnonzero(touched)

    word, place, symbol = (np.concatenate(x) for x in zip(*done))
    order = np.argsort(word * (int(length.max()) + 1) + place)
    word, symbol = word[order], symbol[order]
    strange = np.flatnonzero(symbol < 0)
    if len(strange):
        spelled = [list(chr(-s - 1).encode()) for s in symbol[strange].tolist()]
        sizes = np.ones(len(symbol), np.int64)
        sizes[strange] = [len(x) for x in spelled]
        at = np.repeat(symbol < 0, sizes)
        word, symbol = np.repeat(word, sizes), np.repeat(symbol, sizes)
        symbol[at] = model.byte_ids[np.array([b for x in spelled for b in x])]
    raw = symbol.astype("<i4").tobytes()
    ends = (np.cumsum(np.bincount(word, minlength=len(words))) * 4).tolist()
    return [raw[a:b] for a, b in zip([0, *ends[:-1]], ends)]


def _with_first_space(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts with a space before each that isn't empty, their offsets, and where each run of spaces begins.

    Such a run and the word after it are encoded as one unit, as no piece has a space after another character.
    """
    filled = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][filled], 32)
    offsets = offsets + np.concatenate(([0], np.cumsum(filled)))
    space = data == 32
    begins = space.copy()
    begins[1:] &= ~space[:-1]
    begins[offsets[:-1][filled]] = True
    return data, offsets, np.flatnonzero(begins)


def encode_texts(documents: DataFrame, model: PieceModel, dropout: float = 0.1, seed: int = 0) -> DataFrame:
    """`documents` with the column `pieces`, an array of piece ids; a column of that name is replaced.

    A null or empty text has no pieces. With `dropout` 0 the pieces are those of plain BPE. Equal texts get equal pieces.
    """
    def encode(batches):
        known: dict[int, bytes] = {}
        for rows, data, offsets in text_chunks(batches, "encoded text"):
            data, offsets, start = _with_first_space(data, offsets)
            end = np.append(start[1:], len(data))
            hashes, where, back = np.unique(hash_ranges(data, start, end), return_index=True, return_inverse=True)
            hashes = hashes.tolist()
            if len(known) > REMEMBERED:
                known.clear()
            raw = data.tobytes()
            missing = {h: raw[start[i]:end[i]].decode() for h, i in zip(hashes, where.tolist()) if h not in known}
            if missing:
                known.update(zip(missing, encode_words(model, list(missing.values()), seed, dropout)))
            found = [known[h] for h in hashes]
            flat, size = np.frombuffer(b"".join(found), "<i4"), np.array([len(x) // 4 for x in found], np.int64)
            begin, size = (np.cumsum(size) - size)[back], size[back]
            ends = np.concatenate(([0], np.cumsum(size)))
            ids = flat[np.repeat(begin - ends[:-1], size) + np.arange(ends[-1])]
            lists = pa.ListArray.from_arrays(ends[np.searchsorted(start, offsets)].astype(np.int32), ids)
            yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in range(len(others))), lists], [*others, "pieces"])

    others = [c for c in documents.columns if c != "pieces"]
    kept = documents.select(*[F.col(f"`{c}`") for c in others])
    schema = T.StructType([*kept.schema.fields, T.StructField("pieces", T.ArrayType(T.IntegerType()))])
    return kept.withColumn("encoded text", F.col("text")).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """`encoded` with the column `decoded`, the text of its `pieces`; null or no pieces give an empty text."""
    def decode(batches):
        texts = pa.array(model.texts, pa.large_binary())
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                rows = batch.slice(first, 256)
                lists = pc.fill_null(rows.column("pieces"), [])
                sizes = np.asarray(pc.list_value_length(lists)).astype(np.int64)
                found = texts.take(lists.flatten())
                ends = np.frombuffer(found.buffers()[1], np.int64)[:len(found) + 1]
                data = (found.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
                cuts = ends[np.concatenate(([0], np.cumsum(sizes)))].tolist()
                decoded = [data[a + 1:b].decode("utf-8") for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(decoded, pa.string())], [*others, "decoded"])

    others = [c for c in encoded.columns if c != "decoded"]
    kept = encoded.select(*[F.col(f"`{c}`") for c in others])
    return kept.mapInArrow(decode, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))
