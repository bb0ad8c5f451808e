"""Near-duplicate texts by SimHash fingerprints, matched at the codewords of a covering code.

Two 64-bit fingerprints that differ in few bits differ in at most half as many in one of
their two 32-bit halves. For each half the anchors are the codewords of the [31,26]
Hamming code with one free bit: every half lies within one bit of an anchor (the covering
radius). Two halves that differ in t bits have a half between them that is t/2 bits from
either (rounded up), so both lie within 1 + t/2 bits of its anchor. Each fingerprint is
therefore sent to all anchors within that distance and compared with those it meets
there; no pair within the limit is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientweave.llm.common import saved
from patientweave.llm.components import components

SEED = 42
COVERING_RADIUS = 1
MATRIX_ROWS = 1024  # larger groups are searched outwards from one fingerprint instead


def fingerprint(text: str | None, shingle: int) -> int:
    """The bits set in over half of the hashes of a text's word shingles."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-shingle]]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, (ends[shingle - 1 :] - 1).tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """doc_id and fingerprint (as a signed long) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py(), shingle) for t in batch.column(1)), dtype=np.uint64, count=len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "print"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, print long")


def syndrome(halves: np.ndarray) -> np.ndarray:
    """0 for a codeword, else the number (1 to 31) of the bit that differs from one. Bit 0 is free."""
    found = np.zeros(len(halves), dtype=np.int64)
    for k in range(5):
        checked = sum(1 << i for i in range(1, 32) if i >> k & 1)
        found |= (np.bitwise_count(halves & np.uint32(checked)).astype(np.int64) & 1) << k
    return found


def flips_to_anchors(distance: int) -> list[np.ndarray]:
    """For each syndrome, the bits to flip to reach every codeword within ``distance``."""
    flips: list[list[int]] = [[] for _ in range(32)]
    for n in range(distance + 1):
        for bits in combinations(range(32), n):
            reached = 0
            for bit in bits:
                reached ^= bit
            flips[reached].append(sum(1 << bit for bit in bits))
    return [np.array(x, dtype=np.uint32) for x in flips]


def anchors(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of an anchor (half number and codeword) and the index of a fingerprint near it."""
    reach = COVERING_RADIUS + -(-(max_bits // 2) // 2)
    flips, keys, rows = flips_to_anchors(reach), [], []
    for half in range(2):
        halves = (prints >> np.uint64(32 * half)).astype(np.uint32)
        kinds = syndrome(halves)
        for kind in range(32):
            at = np.flatnonzero(kinds == kind)
            codewords = halves[at][:, None] ^ flips[kind][None, :]
            keys.append((codewords.astype(np.int64) | half << 32).reshape(-1))
            rows.append(np.repeat(at, len(flips[kind])))
    return np.concatenate(keys), np.concatenate(rows)


def links_at_anchor(prints: np.ndarray, max_bits: int) -> list[tuple[np.ndarray, int]]:
    """Linked groups among the distinct fingerprints at one anchor, each with one member for all.

    Groups rather than pairs are returned, so thousands of near copies give as many rows.
    """
    if len(prints) <= MATRIX_ROWS:
        near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= max_bits
        prints = prints[near.sum(axis=1) > 1]
    groups = []
    while len(prints):
        reached, todo, prints = [prints[:1]], [prints[0]], prints[1:]
        while todo and len(prints):
            near = np.bitwise_count(prints ^ todo.pop()) <= max_bits
            if near.any():
                reached.append(prints[near])
                todo.extend(prints[near])
                prints = prints[~near]
        if len(reached) > 1:
            groups.append((np.concatenate(reached[1:]), reached[0][0]))
    return groups


def link_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links a, b between distinct fingerprints (column print), enough to connect all within ``max_bits``."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column(0).to_numpy()
            keys, rows = anchors(found.view(np.uint64), max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found[rows])], ["anchor", "print"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.empty((2, 0), dtype=np.int64)  # the anchor that the next batch may go on with
        for batch in chain(batches, [None]):
            if batch is not None:
                rest = np.concatenate([rest, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
            edges = np.concatenate([[0], np.flatnonzero(np.diff(rest[0])) + 1, [rest.shape[1]]])
            if batch is not None:
                edges = edges[:-1]
            found = []
            several = np.flatnonzero(np.diff(edges) > 1)
            for a, b in zip(edges[several].tolist(), edges[several + 1].tolist()):
                found.extend(links_at_anchor(rest[1, a:b].view(np.uint64), max_bits))
            rest = rest[:, edges[-1] :]
            if found:
                a = np.concatenate([group for group, _ in found]).view(np.int64)
                b = np.repeat(np.array([one for _, one in found], dtype=np.uint64).view(np.int64), [len(g) for g, _ in found])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    met = prints.mapInArrow(spread, "anchor long, print long").repartition("anchor").sortWithinPartitions("anchor", "print")
    return met.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Fingerprint and group of every document: doc_id, fingerprint (16 hex digits), component_id.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    component_id is the smallest identifier that links lead to, the document's own included.
    A text with fewer words than a shingle is hashed whole; a null text or one without
    words has fingerprint zero and is linked like any other. Rows without an identifier
    are returned with their group, but don't name one. Repeated rows are returned as often
    as given. Other columns are ignored; an empty table gives no rows.
    """
    prints = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first"))
    groups = components(link_fingerprints(first.select("print"), max_bits))
    # fingerprints without links are their own group
    known = first.join(groups, first["print"] == groups["node"], "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    known = saved(known, "fingerprint-groups")
    smallest = known.groupBy("root").agg(F.min("first").alias("component_id"))
    named = known.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
