"""Removal of word passages that an earlier document holds as well.

A window is a run of consecutive words of one document. It is removed if the same words
also start in a document with a smaller identifier. Three passes find all of them:

1. Every partition counts its windows in a count-min sketch, and the sketches are added
   up. Counts can only be too high, so a window estimated to occur once does occur once.
2. Only windows estimated to repeat are grouped, exactly.
3. The words that repeated windows cover are cut from the texts.

To count millions of overlapping windows cheaply, a window goes by the smallest hash among
the short word runs (seeds) in it. Neighbouring windows mostly share their seed, equal
windows always do. A run of windows with one seed is one row, and counts once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from patientweave.llm.common import saved, set_aside

SEED_WORDS = 10
# The sketch grows with the texts, up to 2^28 counters a row: 64 MB as bits, which every task can hold. Texts of
# more than 9 GB fill it further, so that more windows are grouped; none is lost.
SKETCH_ROWS = 2
SKETCH_BITS = (16, 28)
BYTES_PER_COUNTER = 32  # a run of windows with one seed comes with every 130 bytes or so
SLICE = 1 << 16  # counters that are merged together
PENDING = 1 << 21  # seeds that are counted together
TWO_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, to mix the bits of a hash
FREQUENT = 10_000  # rows of one passage beyond which they aren't brought together in one task
MOST_FREQUENT_KEYS = 100_000  # so many keys at most go to every task
WORD = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


class RunHashes:
    """Hashes of all runs of ``length`` words, from sums of word hashes times powers of a base."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            n = max(n, 2 * len(self.powers))
            one = np.ones(1, dtype=np.uint64)
            self.powers = np.concatenate([one, np.full(n - 1, self.base, dtype=np.uint64)]).cumprod(dtype=np.uint64)
            self.inverses = np.concatenate([one, np.full(n - 1, self.inverse, dtype=np.uint64)]).cumprod(dtype=np.uint64)

    def sums(self, words: np.ndarray) -> np.ndarray:
        self._grow(len(words) + 1)
        return np.concatenate([np.zeros(1, dtype=np.uint64), (words * self.powers[: len(words)]).cumsum(dtype=np.uint64)])

    def of(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((sums[ends] - sums[starts]) * self.inverses[starts])


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of a hash over all of them."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(TWO_FACTORS[0])
    return x ^ x >> np.uint64(29)


_first, _second = RunHashes(0x5851F42D4C957F2D), RunHashes(0x2545F4914F6CDD1D)


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        x = np.minimum(x[:-span], x[span:])
        span *= 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :]) if width > span else x


class Windows:
    """The windows of one text, in runs that share a seed."""

    def __init__(self, text: str | None, window: int):
        words = (text or "").encode().split()
        self.n_words, self.window = len(words), window
        self.seeds = np.empty(0, dtype=np.uint64)
        if len(words) < window:
            return
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
        self.sums = _first.sums(hashes)
        seed = min(SEED_WORDS, window)
        at = np.arange(len(words) - seed + 1)
        least = sliding_min(_first.of(self.sums, at, at + seed), window - seed + 1)
        self.starts = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        self.counts = np.diff(np.concatenate([self.starts, [len(least)]]))
        self.seeds = least[self.starts]
        self.hashes = hashes

    def rows(self, kept: np.ndarray) -> Iterator[tuple]:
        """For the chosen runs: seed, hash of all words in the run, start, windows and the hashes of these."""
        if not len(kept):
            return
        starts, counts = self.starts[kept], self.counts[kept]
        at = np.arange(self.n_words - self.window + 1)
        single = _first.of(self.sums, at, at + self.window).astype("<u8").tobytes()
        ends = starts + counts + self.window - 1
        whole = _second.of(_second.sums(self.hashes), starts, ends).view(np.int64)
        for seed, run, start, n in zip(self.seeds[kept].view(np.int64).tolist(), whole.tolist(), starts.tolist(), counts.tolist()):
            yield seed, run, start, n, single[8 * start : 8 * (start + n)]


def sketch_bits(docs: DataFrame) -> int:
    """The binary logarithm of the counters in each row of the sketch."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(max((size // BYTES_PER_COUNTER).bit_length(), SKETCH_BITS[0]), SKETCH_BITS[1])


def sketch_places(seeds: np.ndarray, bits: int) -> list[np.ndarray]:
    """The counter of each seed in each row of the sketch."""
    return [(seeds * np.uint64(f) >> np.uint64(64 - bits)).astype(np.int64) for f in TWO_FACTORS[:SKETCH_ROWS]]


def repeated_seeds(docs: DataFrame, window: int, bits: int) -> list[np.ndarray]:
    """The merged sketch, as one bit per counter: whether it counted two or more."""

    def counted(seeds: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Per slice, the counters that saw one seed and those that saw more."""
        rows = sketch_places(np.concatenate(seeds), bits)
        places, times = np.unique(np.concatenate([row + (i << bits) for i, row in enumerate(rows)]), return_counts=True)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(places // SLICE)) + 1, [len(places)]])
        within = (places % SLICE).astype("<u2")
        parts = [
            (int(places[a]) // SLICE, within[a:b][times[a:b] == 1].tobytes(), within[a:b][times[a:b] > 1].tobytes()) for a, b in zip(edges, edges[1:])
        ]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*parts), (pa.int64(), pa.binary(), pa.binary()))], ["slice", "once", "more"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds, n = [], 0
        for batch in batches:
            for text in batch.column(0):
                seeds.append(Windows(text.as_py(), window).seeds)
                n += len(seeds[-1])
                if n > PENDING:
                    yield from counted(seeds)
                    seeds, n = [], 0
        if n:
            yield from counted(seeds)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up one slice after another."""

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([at]), pa.array([np.packbits(counts > 1).tobytes()], pa.binary())], ["slice", "bits"])

        at, counts = None, np.zeros(SLICE, dtype=np.uint8)
        for batch in batches:
            for i, once, more in zip(*(column.to_pylist() for column in batch.columns)):
                if i != at:
                    if at is not None:
                        yield merged()
                    at, counts = i, np.zeros(SLICE, dtype=np.uint8)
                once = np.frombuffer(once, dtype="<u2")
                counts[once] = np.minimum(counts[once] + 1, 2)
                counts[np.frombuffer(more, dtype="<u2")] = 2
        if at is not None:
            yield merged()

    partial = docs.select("text").mapInArrow(count, "slice long, once binary, more binary")
    slices = partial.repartition("slice").sortWithinPartitions("slice").mapInArrow(add, "slice long, bits binary")
    merged = np.zeros((SKETCH_ROWS << bits) // 8, dtype=np.uint8).reshape(-1, SLICE // 8)
    for row in slices.collect():
        merged[row["slice"]] = np.frombuffer(row["bits"], dtype=np.uint8)
    return list(merged.reshape(SKETCH_ROWS, -1))


def candidate_runs(docs: DataFrame, window: int) -> DataFrame:
    """The runs of windows estimated to repeat."""
    size = sketch_bits(docs)
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_seeds(docs, window, size))
    schema = pa.schema(
        [("doc_id", pa.int64()), ("text_key", pa.int64()), ("seed", pa.int64()), ("run", pa.int64()), ("start", pa.int64()), ("windows", pa.int64()), ("hashes", pa.binary())]
    )

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for text, doc_id, key in zip(batch.column(0), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = Windows(text.as_py(), window)
                if not len(found.seeds):
                    continue
                kept = np.ones(len(found.seeds), dtype=bool)
                for bits, places in zip(sketch.value, sketch_places(found.seeds, size)):
                    kept &= (bits[places >> 3] >> (7 - (places & 7)).astype(np.uint8) & 1).astype(bool)
                rows.extend((doc_id, key, *row) for row in found.rows(np.flatnonzero(kept)))
                if len(rows) > 10_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.mapInArrow(choose, "doc_id long, text_key long, seed long, run long, start long, windows long, hashes binary")


def single_windows(runs: DataFrame) -> DataFrame:
    """One row per window of the given runs."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                n = part["windows"].to_numpy()
                if not len(n):
                    continue
                row = np.repeat(np.arange(len(n)), n)
                place = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
                hashes = np.frombuffer(b"".join(part["hashes"].to_pylist()), dtype="<u8").view(np.int64)
                columns = [part[c].to_numpy()[row] for c in ("doc_id", "text_key", "seed")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c) for c in (*columns, part["start"].to_numpy()[row] + place, hashes)],
                    ["doc_id", "text_key", "seed", "start", "hash"],
                )

    return runs.mapInArrow(split, "doc_id long, text_key long, seed long, start long, hash long")


def with_first(rows: DataFrame, firsts: DataFrame, keys: list[str]) -> DataFrame:
    """The rows with the first document of their keys, if that is an earlier one.

    ``firsts`` has the keys, first and n, the number of rows. Very frequent keys are few, so they are
    sent to all tasks, and their rows stay where they are.
    """
    total = firsts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = firsts.where(F.col("n") > max(FREQUENT, total // MOST_FREQUENT_KEYS)).select(*keys, F.col("first").alias("known"))
    rows = rows.join(F.broadcast(frequent), keys, "left")
    others = rows.where("known is null").drop("known").join(firsts.select(*keys, "first"), keys)
    return rows.where("known is not null").withColumnRenamed("known", "first").unionByName(others).where("doc_id > first")


def repeated_spans(docs: DataFrame, window: int) -> DataFrame:
    """Spans of words (start, stop) covered by windows that also start in an earlier document.

    ``docs`` has the columns text, doc_id and text_key.
    """
    kind = ["seed", "run", "windows"]
    runs = saved(candidate_runs(docs, window), "repeated-windows")
    # copies of a whole run go by its first document
    firsts = saved(runs.groupBy(*kind).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "first-runs")
    whole = with_first(runs.drop("hashes"), firsts, kind)
    whole = whole.select("doc_id", "text_key", "start", (F.col("start") + F.col("windows") + (window - 1)).alias("stop"))
    # runs that share a seed but differ may still share windows; one run of each kind is enough to tell
    mixed_seeds = firsts.groupBy("seed").agg(F.count("*").alias("kinds")).where("kinds > 1").select("seed")
    leading = runs.join(firsts.drop("n").join(mixed_seeds, "seed"), kind).where("doc_id = first")
    single = saved(single_windows(leading.select("doc_id", "text_key", "seed", "start", "windows", "hashes")), "compared-windows")
    earliest = saved(single.groupBy("seed", "hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1"), "first-windows")
    parts = with_first(single, earliest, ["seed", "hash"])
    return whole.union(parts.select("doc_id", "text_key", "start", (F.col("start") + window).alias("stop")))


def cut_words(text: str, starts: list[int], stops: list[int]) -> tuple[str, int, int]:
    """The text without the words in the spans, its number of words and how many went."""
    words = WORD.findall(text.encode())
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, stops, -1)
    covered = change.cumsum()[:-1] > 0
    kept = b"".join([w for w, out in zip(words, covered.tolist()) if not out])
    return kept.decode(), len(words), int(covered.sum())


def drop_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without the words covered by windows that an earlier document holds.

    All columns are kept; n_words (before) and n_removed are added or replaced. Windows are judged on
    the texts as given, and repeats within one document stay. White space before a cut word
    stays and that behind it goes. Null texts stay null and count no words; rows without an
    identifier neither lose words nor cost others any. Rows that share an identifier count
    as one document, each with its own text.
    """
    work, restore = set_aside(docs.drop("n_words", "n_removed"), doc_id=id_col, text=text_col)
    key = F.xxhash64("text")
    source = work.select("text", F.col("doc_id").cast("long").alias("doc_id"), key.alias("text_key"))
    spans = repeated_spans(source.where("doc_id is not null and text is not null"), window)
    spans = spans.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(
        F.collect_list("start").alias("_starts"), F.collect_list("stop").alias("_stops")
    )
    joined = work.join(spans, (work["doc_id"].cast("long") == spans["_doc"]) & (key == spans["_key"]), "left").drop("_doc", "_key")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for text, starts, stops in zip(batch["text"], batch["_starts"], batch["_stops"]):
                text = text.as_py()
                if starts.is_valid:
                    text, n, removed = cut_words(text, starts.as_py(), stops.as_py())
                else:
                    n, removed = len((text or "").encode().split()), 0
                texts.append(text)
                n_words.append(n)
                n_removed.append(removed)
            counts = [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(texts, pa.string()), batch["others"], *counts], ["doc_id", "text", "others", "n_words", "n_removed"])

    schema = StructType([*work.schema.fields, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return restore(joined.mapInArrow(cut, schema), "n_words", "n_removed")
