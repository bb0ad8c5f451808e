"""Token ids of a corpus in compact binary files.

Each id takes only the bits that the vocabulary needs. A file is a row of records;
each record holds whole documents and ends with one line feed:

    4 bytes  PWT1          uint32  bits per id        uint64  documents
    uint64   ids           uint64  blocks             uint64  bytes of packed ids
    int64    document identifier, per document        (0 for a null one)
    uint8    1 for a null identifier, per document
    uint64   ids of the record up to the document's end, per document
    uint64   byte offset of the block in the packed ids, per block
    packed ids

Blocks hold 4096 ids (the last one fewer), so any span of ids is read by unpacking
only the blocks that it touches.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from patientweave.llm.common import saved
from patientweave.llm.word_encoder import text_encoder

MAGIC = b"PWT1"
HEAD = struct.Struct("<4sIQQQQ")
LANES = 64  # ids packed together: they fill exactly as many 64-bit numbers as an id has bits
BLOCK_IDS = 4096
RECORD_IDS = 1 << 19
RECORDS_PER_FILE = 16


def bits_for(vocabulary_size: int) -> int:
    """The fewest bits that tell all ids of a vocabulary apart."""
    return max(1, int(vocabulary_size - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    lanes = np.zeros((-(-len(ids) // LANES), LANES), dtype="<u8")
    lanes.reshape(-1)[: len(ids)] = ids
    packed = np.zeros((len(lanes), bits), dtype="<u8")
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        packed[:, word] |= lanes[:, lane] << np.uint64(shift)
        if shift + bits > 64:
            packed[:, word + 1] |= lanes[:, lane] >> np.uint64(64 - shift)
    return packed.tobytes()


def unpack_ids(data: bytes | memoryview, n: int, bits: int) -> np.ndarray:
    packed = np.frombuffer(data, dtype="<u8").reshape(-1, bits)
    lanes = np.empty((len(packed), LANES), dtype="<u4")
    mask = np.uint64((1 << bits) - 1)
    for lane in range(LANES):
        word, shift = divmod(lane * bits, 64)
        value = packed[:, word] >> np.uint64(shift)
        if shift + bits > 64:
            value = value | packed[:, word + 1] << np.uint64(64 - shift)
        lanes[:, lane] = value & mask
    return lanes.reshape(-1)[:n]


def write_record(doc_ids: list[int | None], ids: list[np.ndarray], bits: int) -> bytes:
    """One record of whole documents."""
    stream = np.concatenate(ids) if ids else np.empty(0, dtype="<u4")
    packed = pack_ids(stream, bits)
    offsets = np.arange(0, len(packed), BLOCK_IDS // 8 * bits, dtype="<u8")  # a block fills whole lanes
    return b"".join(
        [
            HEAD.pack(MAGIC, bits, len(ids), len(stream), len(offsets), len(packed)),
            np.array([d or 0 for d in doc_ids], dtype="<i8").tobytes(),
            np.array([d is None for d in doc_ids], dtype="u1").tobytes(),
            np.cumsum([len(x) for x in ids], dtype="<u8").tobytes(),
            offsets.tobytes(),
            packed,
        ]
    )


@dataclass
class Record:
    """A record's index, with its ids unpacked on demand."""

    doc_ids: list[int | None]
    ends: np.ndarray
    bits: int
    n_ids: int
    offsets: np.ndarray
    packed: memoryview

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the record, unpacking only their blocks."""
        first, last = start // BLOCK_IDS, -(-stop // BLOCK_IDS)
        if first >= last:
            return np.empty(0, dtype="<u4")
        begin = int(self.offsets[first])
        end = int(self.offsets[last]) if last < len(self.offsets) else len(self.packed)
        held = min(last * BLOCK_IDS, self.n_ids) - first * BLOCK_IDS
        return unpack_ids(self.packed[begin:end], held, self.bits)[start - first * BLOCK_IDS : stop - first * BLOCK_IDS]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        stream, start = self.ids(0, self.n_ids), 0
        for doc_id, end in zip(self.doc_ids, self.ends.tolist()):
            yield doc_id, stream[start:end]
            start = end


def read_records(data: bytes) -> Iterator[Record]:
    """The records of one file, in order."""
    view, at = memoryview(data), 0
    while at < len(view):
        magic, bits, docs, n_ids, blocks, size = HEAD.unpack_from(view, at)
        if magic != MAGIC:
            raise ValueError("not a token file")
        at += HEAD.size
        parts = []
        for dtype, count in (("<i8", docs), ("u1", docs), ("<u8", docs), ("<u8", blocks)):
            parts.append(np.frombuffer(view, dtype, count, at))
            at += parts[-1].nbytes
        names = [None if null else d for d, null in zip(parts[0].tolist(), parts[1].tolist())]
        yield Record(names, parts[2], bits, n_ids, parts[3], view[at : at + size])
        at += size + 1  # the line feed


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write every document's ids and an end id, in ascending order of identifier.

    A null text counts as empty. Null identifiers come first; rows that share an
    identifier keep an order fixed by their texts. Other columns are ignored. A stopped
    task leaves no file behind, as Spark's writer commits the files.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        bits = bits_for(max(encoder.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1))
        end = np.array([end_id], dtype="<u4")
        names, ids, held = [], [], 0
        for batch in batches:
            for name, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                names.append(name)
                ids.append(np.concatenate([found, end]))
                held += len(ids[-1])
                if held >= RECORD_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([write_record(names, ids, bits)], pa.binary())], ["record"])
                    names, ids, held = [], [], 0
        if names:
            yield pa.RecordBatch.from_arrays([pa.array([write_record(names, ids, bits)], pa.binary())], ["record"])

    ordered = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", F.xxhash64("text"))
    )
    # the text writer stores a string's bytes as they are, so it can write any format
    rows = ordered.mapInArrow(records, "record binary").select(F.col("record").cast("string"))
    rows.write.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """What token files hold, one row per document.

    Returns doc_id, start (ids of all documents before it), n_tokens and ids_crc32 (of
    the ids as little-endian unsigned 32-bit integers). An empty folder gives no rows.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                start = 0
                for record in read_records(content.as_buffer()):
                    rows = []
                    for doc_id, ids in record.documents():
                        rows.append((name, doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
                        start += len(ids)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), *[pa.int64()] * 4))],
                        ["file", "doc_id", "start_in_file", "n_tokens", "ids_crc32"],
                    )

    content = spark.read.format("binaryFile").load(path).select("path", "content")
    rows = saved(
        content.mapInArrow(digests, "file string, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"), "token-digests"
    )
    # one row per file, so a window over all of them stays small
    files = rows.groupBy("file").agg(F.min(F.struct("doc_id", "file")).alias("first"), F.sum("n_tokens").alias("held"))
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"))
    return rows.join(files, "file").select("doc_id", (F.col("before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32")
