"""Encoding with a SentencePiece merge vocabulary, with merges dropped at random but repeatably.

Training on several segmentations of the same words makes a model robust to them. A word is
segmented by taking the best merge of two neighbouring pieces until none is left. Each time
a merge comes up, a hash of the seed, the document, the word's place in it and the number of
merges tried so far decides whether it is skipped. So every occurrence of a word is segmented
anew, and the same seed gives the same pieces on every machine. All segmentations decode to
the text they came from.

Texts are cut where no piece joins two characters, and parts of the same length are merged
together, one merge of each part at a time.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"  # stands for a space in the vocabulary
PLACE_BITS = 6  # parts of up to 2^6 characters are merged together, longer ones alone
NO_MERGE = np.iinfo(np.int32).max
CHARS_AT_ONCE = 1_000_000
PARTS_AT_ONCE = 20_000
WORD = 0xFFFFFFFFFFFFFFFF


def draws(key, turn: int):
    """32 random bits for a part's merge; ``key`` is a number or an array of them."""
    x = key + (turn * 0x9E3779B97F4A7C15 & WORD) & WORD
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9 & WORD
    x = (x ^ x >> 27) * 0x94D049BB133111EB & WORD
    return x >> 32


class PieceCoder:
    """Segments text with the vocabulary of a merge-type (BPE) SentencePiece model.

    Symbols are numbered by rank, the best merge first; characters without a piece of their
    own follow in the order of Unicode.
    """

    def __init__(self, path: str, dropout: float, seed: int):
        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        special = {i for i in range(size) if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)}
        self.raw = [b"" if i in special else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        for b, i in enumerate(byte_ids):
            self.raw[i] = bytes([b])
        ids = {piece.replace(SPACE, " "): i for i, piece in enumerate(pieces) if i not in special}
        order = sorted(ids, key=lambda piece: -model.get_score(ids[piece]))
        self.listed = len(order)
        self.ids = np.array([ids[piece] for piece in order] + [0], dtype="<u4")
        self.byte_ids = np.array(byte_ids, dtype="<u4")
        self.symbols = np.arange(self.listed, self.listed + 0x110000, dtype=np.int32)
        ranks = {piece: rank for rank, piece in enumerate(order)}
        for piece, rank in ranks.items():
            if len(piece) == 1:
                self.symbols[ord(piece)] = rank
        symbol = {c: int(self.symbols[ord(c)]) for c in set("".join(order))} | ranks
        self.merges = {
            symbol[piece[:i]] << 32 | symbol[piece[i:]]: rank
            for piece, rank in ranks.items()
            for i in range(1, len(piece))
            if piece[:i] in symbol and piece[i:] in symbol
        }
        self.pairs = np.array(sorted(self.merges) + [WORD >> 1])
        self.merged = np.array([self.merges.get(pair, -1) for pair in self.pairs.tolist()], dtype=np.int32)
        inside = {symbol[a] << 32 | symbol[b] for piece in order for a, b in zip(piece, piece[1:])}
        self.inside = np.array(sorted(inside) + [WORD >> 1])
        self.limit, self.seed = int(dropout * (1 << 32)), seed

    def _ranked(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The merges of neighbours as one number each: rank, then place."""
        pairs = left.astype(np.int64) << 32 | right
        found = np.searchsorted(self.pairs, pairs)
        return np.where(self.pairs[found] == pairs, self.merged[found] << PLACE_BITS | place, NO_MERGE).astype(np.int32)

    def _merge_together(self, symbols, first, before, after, starts, size, keys) -> None:
        """Merge parts of the same size. A symbol that went into the one before it becomes -1."""
        places = np.arange(size - 1, dtype=np.int32)[:, None]
        agenda = np.full((size, len(starts)), NO_MERGE, dtype=np.int32)
        agenda[:-1] = self._ranked(symbols[starts + places], symbols[starts + places + 1], places)
        turn = 0
        while True:
            best = agenda.min(axis=0)
            column = np.flatnonzero(best != NO_MERGE)
            if not len(column):
                return
            if 4 * len(column) < 3 * len(best):
                agenda, starts, keys, best = agenda[:, column], starts[column], keys[column], best[column]
                column = np.arange(len(column))
            best = best[column]
            agenda[best & (1 << PLACE_BITS) - 1, column] = NO_MERGE
            if self.limit:
                taken = draws(keys[column], turn) >= self.limit
                column, best = column[taken], best[taken]
            turn += 1
            start, place, rank = starts[column], best & (1 << PLACE_BITS) - 1, best >> PLACE_BITS
            i = start + place
            j = after[i]
            k = after[j]
            symbols[i], symbols[j], after[i], before[k] = rank, -1, k, i
            agenda[j - start, column] = NO_MERGE
            on = np.flatnonzero(~first[k])
            agenda[place[on], column[on]] = self._ranked(rank[on], symbols[k[on]], place[on])
            on = np.flatnonzero(~first[i])
            h = before[i[on]]
            place = h - start[on]
            agenda[place, column[on]] = self._ranked(symbols[h], rank[on], place)

    def _merge_alone(self, part: list[int], key: int) -> list[int]:
        """The same for one part of any size."""
        rank_of, limit, n, turn = self.merges.get, self.limit, len(part), 0
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = [rank << 32 | i for i in range(n - 1) if (rank := rank_of(part[i] << 32 | part[i + 1])) is not None]
        heapify(agenda)
        while agenda:
            merge = heappop(agenda)
            i, merged = merge & 0xFFFFFFFF, merge >> 32
            j = after[i]
            if part[i] < 0 or j >= n or rank_of(part[i] << 32 | part[j]) != merged:
                continue  # a neighbour has changed since
            turn += 1
            if limit and draws(key, turn - 1) < limit:
                continue
            part[i], part[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := rank_of(merged << 32 | part[k])) is not None:
                    heappush(agenda, rank << 32 | i)
            h = before[i]
            if h >= 0 and (rank := rank_of(part[h] << 32 | merged)) is not None:
                heappush(agenda, rank << 32 | h)
        return part

    def encode_all(self, texts: list[str], doc_ids: list[int | None]) -> list[bytes]:
        """The ids of each document's text as little-endian unsigned 32-bit integers."""
        spaced = [" " + text if text else "" for text in texts]  # the model puts a space before every text
        chars = np.frombuffer("".join(spaced).encode("utf-32-le"), dtype="<u4")
        n, ends = len(chars), np.cumsum([len(text) for text in spaced])
        if not n:
            return [b""] * len(texts)
        begins = np.concatenate([[0], ends[:-1]])
        symbols = self.symbols[chars]
        pairs = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
        first = np.ones(n + 1, dtype=bool)
        first[1:-1] = self.inside[np.searchsorted(self.inside, pairs)] != pairs
        first[begins] = True
        starts = np.flatnonzero(first)
        starts, sizes = starts[:-1], np.diff(starts)
        doc = np.searchsorted(ends, starts, side="right")
        seeds = np.array([zlib.crc32(f"{self.seed} {doc_id}".encode()) << 32 for doc_id in doc_ids], dtype=np.uint64)
        keys = seeds[doc] + (starts - begins[doc]).astype(np.uint64)
        before, after = np.arange(-1, n), np.arange(1, n + 2)
        for size in np.unique(sizes[sizes > 1]).tolist():
            parts = np.flatnonzero(sizes == size)
            if size <= 1 << PLACE_BITS:
                for i in range(0, len(parts), PARTS_AT_ONCE):
                    some = parts[i : i + PARTS_AT_ONCE]
                    self._merge_together(symbols, first, before, after, starts[some], size, keys[some])
            else:
                for start, key in zip(starts[parts].tolist(), keys[parts].tolist()):
                    symbols[start : start + size] = self._merge_alone(symbols[start : start + size].tolist(), key)
        # characters without a piece are spelled in bytes
        unlisted = symbols >= self.listed
        counts, rare = (symbols >= 0).astype(np.int64), chars[unlisted]
        counts[unlisted] += (rare >= 0x80).astype(np.int64) + (rare >= 0x800) + (rare >= 0x10000)
        ids = np.repeat(self.ids[np.minimum(symbols, self.listed)], counts)
        ids[np.repeat(unlisted, counts)] = self.byte_ids[np.frombuffer(rare.tobytes().decode("utf-32-le").encode(), dtype=np.uint8)]
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return [ids[a:b].tobytes() for a, b in zip(bounds[begins].tolist(), bounds[ends].tolist())]

    def encode(self, text: str, doc_id: int | None = None) -> bytes:
        """The ids of one document's text."""
        return self.encode_all([text], [doc_id])[0]

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids."""
        raw = self.raw
        return b"".join([raw[i] for i in np.frombuffer(ids, dtype="<u4").tolist()])[1:].decode()


_coders: dict[tuple, PieceCoder] = {}


def piece_coder(path: str, dropout: float, seed: int) -> PieceCoder:
    """This worker's coder for a model, kept from task to task."""
    key = (path, dropout, seed)
    if key not in _coders:
        _coders[key] = PieceCoder(path, dropout, seed)
    return _coders[key]


def encode_with_dropout(
    docs: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every text as pieces: doc_id, n_pieces and ids (little-endian unsigned 32-bit).

    Each merge is skipped with probability ``dropout``, drawn anew for every occurrence of a
    word; with 0 the pieces are those of the model itself. A null or empty text has no
    pieces; null and repeated identifiers are passed on; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model, dropout, seed)
        for batch in batches:
            doc_ids, texts, ids = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()], []
            while len(ids) < len(texts):
                start, end, chars = len(ids), len(ids), 0
                while end < len(texts) and chars < CHARS_AT_ONCE:
                    chars, end = chars + len(texts[end]), end + 1
                ids += coder.encode_all(texts[start:end], doc_ids[start:end])
            columns = [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_pieces", "ids"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, n_pieces long, ids binary")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The texts of encoded documents: doc_id and text. A document without pieces has an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = piece_coder(model, 0.0, 0)
        for batch in batches:
            texts = [coder.decode(ids.as_py()) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")
