"""Packing a corpus into training sequences of bounded length.

Documents keep their order and run on from sequence to sequence. Where to cut is found
by dynamic programming over the possible cuts: the ends of documents and sentences, and
places within overlong sentences. ``best[j]``, the least cost of everything before cut
j, is the least of ``best[i] + padding(j - i)`` over the cuts i at most one window
before, plus the penalty of cutting at j. Padding falls by one with each token, so the
least ``best[i] + position[i]`` in the window decides; a monotone queue keeps it.
Windows whose length is a power of two need no padding and are tried besides.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientweave.llm.word_encoder import TextEncoder, text_encoder

# Costs are in tokens of padding.
SENTENCE_CUT = 2  # a document goes on in the next sequence
FORCED_CUT = 24  # a sentence does
SEQUENCE = 1  # so that short sequences are not preferred to full ones
FORCED_EVERY = 64  # tokens between the possible cuts within an overlong sentence
SHORTEST_UNPADDED = 256  # shorter powers of two are left to the end of a partition
BUFFER_TOKENS = 1 << 18

PIECES = "doc_id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


def sentence_ends(encoder: TextEncoder) -> np.ndarray:
    """For each id, whether it is a run of marks that ends a sentence."""
    vocabulary = encoder.tokenizer.get_vocab(with_added_tokens=True)
    ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
    for token, i in vocabulary.items():
        text = token.removesuffix("</w>")
        ends[i] = any(c in ".!?" for c in text) and not any(c.isalnum() for c in text)
    return ends


def possible_cuts(n: int, doc_ends: np.ndarray, sentences: np.ndarray, every: int = FORCED_EVERY) -> tuple[list[int], list[int]]:
    """Positions from 0 to n where a window may end, ascending, and the penalty of each."""
    penalty = np.full(n + 1, -1, dtype=np.int64)
    penalty[sentences] = SENTENCE_CUT
    penalty[doc_ends] = 0
    penalty[[0, n]] = 0
    cuts = np.flatnonzero(penalty >= 0)
    for i in np.flatnonzero(np.diff(cuts) > 2 * every).tolist():
        penalty[cuts[i] + every : cuts[i + 1] : every] = FORCED_CUT
    cuts = np.flatnonzero(penalty >= 0)
    return cuts.tolist(), penalty[cuts].tolist()


def choose_cuts(cuts: list[int], penalties: list[int], window: int) -> list[int]:
    """The cuts of the cheapest split into windows; first and last always belong to it."""
    index = {p: i for i, p in enumerate(cuts)}
    free = [1 << k for k in range(SHORTEST_UNPADDED.bit_length() - 1, window.bit_length()) if 1 << k < window]
    best, came = [0] * len(cuts), [0] * len(cuts)
    queue = deque([(0, 0, 0)])  # (best + position, position, index), ascending in both
    for j in range(1, len(cuts)):
        at = cuts[j]
        while queue[0][1] < at - window:
            queue.popleft()
        least, _, i = queue[0]
        cost = least + window - at
        for length in free:
            k = index.get(at - length)
            if k is not None and best[k] < cost:
                cost, i = best[k], k
        best[j] = cost = cost + penalties[j] + SEQUENCE
        came[j] = i
        key = cost + at
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, at, j))
    chosen, j = [len(cuts) - 1], len(cuts) - 1
    while j:
        j = came[j]
        chosen.append(j)
    return [cuts[j] for j in reversed(chosen)]


def powers_of_two(n: int) -> list[int]:
    """The powers of two that add up to n, largest first."""
    return [1 << k for k in reversed(range(n.bit_length())) if n >> k & 1]


class Packer:
    """Packs a stream of documents, holding about ``BUFFER_TOKENS`` ids and one document."""

    def __init__(self, window: int, ends_sentence: np.ndarray, first_sequence: int):
        self.window, self.ends_sentence, self.sequence = window, ends_sentence, first_sequence
        self.held: list[tuple[int | None, int, int, np.ndarray]] = []  # identifier, start, all tokens, ids from there
        self.tokens = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> Iterator[tuple]:
        self.held.append((doc_id, 0, len(ids), ids))
        self.tokens += len(ids)
        if self.tokens >= BUFFER_TOKENS:
            yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of the windows chosen so far; the open window stays unless it is the last."""
        if not self.tokens:
            return
        stream = np.concatenate([ids for *_, ids in self.held])
        doc_ends = np.cumsum([len(ids) for *_, ids in self.held])
        sentences = np.flatnonzero(self.ends_sentence[stream]) + 1
        cuts = choose_cuts(*possible_cuts(len(stream), doc_ends, sentences, min(FORCED_EVERY, self.window // 2)), self.window)
        if last:  # what is left over needs no padding in powers of two
            rest = cuts[-1] - cuts[-2]
            if rest < self.window:
                cuts = [*cuts[:-1], *(cuts[-2] + np.cumsum(powers_of_two(rest))).tolist()]
        else:
            cuts = cuts[:-1]
        documents = iter(self.held)
        doc_id, start, total, ids = next(documents)
        for begin, end in zip(cuts, cuts[1:]):
            offset, room = 0, end - begin
            while room:
                while not len(ids):
                    doc_id, start, total, ids = next(documents)
                piece, ids = ids[:room], ids[room:]
                yield doc_id, start, piece.tobytes(), total, self.sequence, offset
                start += len(piece)
                offset += len(piece)
                room -= len(piece)
            self.sequence += 1
        self.held = ([(doc_id, start, total, ids)] if len(ids) else []) + list(documents)
        self.tokens = len(stream) - cuts[-1]


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents, each followed by ``end_id``, into sequences of at most ``window`` ids.

    Returns one row per piece of a document: doc_id, start (the document's ids before the
    piece), ids (little-endian unsigned 32-bit), doc_tokens (with the end id), sequence_id
    and offset within the sequence. Every id lies in exactly one piece. Sequences are meant
    to be padded to ``window`` unless their length is a power of two.

    Each partition of the input is packed by itself in the order it has, so nothing is
    shuffled and at most a handful of sequences per partition stay short. A null text
    counts as empty and gives its end id alone; null and repeated identifiers are kept as
    they are; an empty table gives no rows. Other columns are ignored.
    """
    schema = pa.schema(
        [("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        ends = sentence_ends(encoder)
        end = np.array([end_id], dtype="<u4")
        packer = Packer(window, ends, TaskContext.get().partitionId() << 40)
        found: list[tuple] = []
        for batch in batches:
            for name, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                found.extend(packer.add(name, np.concatenate([ids, end])))
                if len(found) >= 1000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)
                    found = []
        found.extend(packer.pack(last=True))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(pieces, PIECES)
