"""Passages in which a text says the same words over and over.

A run is a stretch of words that are identical to those one period further on, for two
periods at least, and that no neighbouring word extends. The words up to each place have a
state in the suffix automaton of the text. Its suffix links lead from longer to shorter
endings, and a link-cut tree keeps for each of them the place where it last ended. Every
appended word visits its path of links: the path falls into segments that last ended at the
same place, and from the longest ending of a segment follows how far the text agrees with
that earlier place. If it agrees over at least the distance between both, the words repeat
with that distance as their period. Then the path is recoloured with the new place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, to mix the hashes of neighbouring words
ROWS_PER_BATCH = 500

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
SCHEMA = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("runs", pa.list_(RUN))])


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """The state of each beginning of the text, and the longest ending and suffix link of every state."""
    longest, link, follow = [0], [-1], [{}]
    states, last = [], 0
    for word in words:
        new = len(longest)
        longest.append(longest[last] + 1)
        link.append(0)
        follow.append({})
        at = last
        while at >= 0 and word not in follow[at]:
            follow[at][word] = new
            at = link[at]
        if at >= 0:
            to = follow[at][word]
            if longest[to] != longest[at] + 1:  # only its shorter endings are meant: they get a state of their own
                split = len(longest)
                longest.append(longest[at] + 1)
                link.append(link[to])
                follow.append(follow[to].copy())
                link[to] = split
                while at >= 0 and follow[at].get(word) == to:
                    follow[at][word] = split
                    at = link[at]
                to = split
            link[new] = to
        states.append(new)
        last = new
    return states, longest, link


class LastEnds:
    """Where the endings on each path of suffix links last ended.

    Paths visited last are kept as splay trees, shorter endings to the left. All endings of
    one tree last ended at the same place, which is noted at its root.
    """

    def __init__(self, link: list[int]):
        self.up = link.copy()
        self.left, self.right, self.end = [-1] * len(link), [-1] * len(link), [-1] * len(link)

    def _lift(self, x: int) -> None:
        """Exchange a node with its parent in the splay tree."""
        up, left, right = self.up, self.left, self.right
        y = up[x]
        z = up[y]
        if z >= 0 and left[z] == y:
            left[z] = x
        elif z >= 0 and right[z] == y:
            right[z] = x
        else:
            self.end[x] = self.end[y]
        if left[y] == x:
            inner = left[y] = right[x]
            right[x] = y
        else:
            inner = right[y] = left[x]
            left[x] = y
        if inner >= 0:
            up[inner] = y
        up[y], up[x] = x, z

    def _splay(self, x: int) -> None:
        up, left, right = self.up, self.left, self.right
        while (y := up[x]) >= 0 and (left[y] == x or right[y] == x):
            z = up[y]
            if z >= 0 and (left[z] == y or right[z] == y):
                self._lift(y if (left[y] == x) == (left[z] == y) else x)
            self._lift(x)

    def visit(self, state: int, place: int) -> list[tuple[int, int]]:
        """The last end and the deepest state of each segment above a state, which then all end at ``place``."""
        segments, below = [], -1
        while state >= 0:
            self._splay(state)
            end, deeper = self.end[state], self.right[state]
            if end >= 0:
                segments.append((end, state))
            if deeper >= 0:
                self.end[deeper] = end
            self.right[state] = below
            below, state = state, self.up[state]
        self.end[below] = place
        return segments


def runs_within(words: list, shortest: int) -> list[tuple[int, int, int]]:
    """All runs of at least ``shortest`` words and two periods: start, length and smallest period."""
    states, longest, link = suffix_automaton(words)
    ends, last_word = LastEnds(link), {}
    for place, state in enumerate(states):
        for end, deepest in ends.visit(state, place):
            period, agree = place - end, longest[deepest]
            if period <= agree:
                last_word[place - period - agree + 1, period] = place
    return [(start, end - start + 1, period) for (start, period), end in last_word.items() if end - start + 1 >= shortest]


def repetitive_stretches(hashes: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Parts of a text outside of which there are no runs.

    A run has half of ``shortest`` neighbouring words at least that stand in it again, and
    such repeated windows cover all of it. Other words are left out before the costly search.
    """
    width, todo = (shortest + 1) // 2, [(0, len(hashes))]
    while todo:
        first, last = todo.pop()
        if last - first < shortest:
            continue
        part = hashes[first:last]
        windows = np.zeros(len(part) - width + 1, dtype=np.uint64)
        for i in range(width):
            windows = windows * FACTOR + part[i : i + len(windows)]
        _, kinds, times = np.unique(windows, return_inverse=True, return_counts=True)
        change = np.zeros(len(part) + 2, dtype=np.int64)
        again = np.flatnonzero(times[kinds] > 1) + 1
        change[again] += 1
        change[again + width] -= 1
        edges = np.flatnonzero(np.diff(change.cumsum() > 0))
        for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if (a, b) == (0, len(part)):
                yield first, last
            else:  # what repeated it may lie outside of the part
                todo.append((first + a, first + b))


def collapse(text: str | None, shortest: int) -> tuple[str, list[tuple[int, int, int]]]:
    """The words of a text without repeated periods, and its runs by start and period."""
    words = (text or "").encode().split()
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    runs = []
    for first, last in repetitive_stretches(hashes, shortest):
        runs += [(first + start, length, period) for start, length, period in runs_within(words[first:last], shortest)]
    if runs:
        kept = np.ones(len(words), dtype=bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [word for word, stays in zip(words, kept.tolist()) if stays]
    return b" ".join(words).decode(), sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(docs: DataFrame, shortest: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document with its periodic runs reduced to their first period.

    Returns doc_id, text (the words left, joined by one space) and runs, an array of start,
    length and period in words, by start and period. Runs have at least ``shortest`` words and
    two periods. Words are separated by ASCII white space. A null text counts as empty; null
    and repeated identifiers are kept as they are; an empty table gives no rows. Other
    columns are ignored. A task holds one text at a time, with about one kilobyte for each
    word of its longest repetitive part.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                texts, runs = zip(*[collapse(text.as_py(), shortest) for text in part.column(1)])
                runs = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(texts, pa.string()), pa.array(runs, pa.list_(RUN))], schema=SCHEMA)

    source = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    return source.mapInArrow(run, "doc_id long, text string, runs array<struct<start:long,length:long,period:long>>")
