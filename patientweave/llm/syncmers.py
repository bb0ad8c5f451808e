"""Document fingerprints from closed syncmers.

A run of five words is an anchor if the smallest hash among its word pairs belongs to its
first or last pair. That depends on these five words alone, so a passage has the same
anchors in whatever text it stands, and they are never far apart. A fingerprint holds the
anchors with the smallest hashes and where they stand. Two texts are compared by the
anchors that they share in the same arrangement.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from patientweave.llm.common import words_of

PAIRS = 4  # overlapping word pairs in a run of five words
ANCHORS = 64  # in a fingerprint, at most; the likeness of long texts is an estimate from as many


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchor_hashes(words: Column) -> Column:
    """For each run of five words its hash if it is an anchor, else null."""

    def chosen(pairs: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            inner = [F.get(pairs, i + n) for n in range(1, PAIRS)]
            return F.when(F.least(first, inner[-1]) <= F.least(*inner[:-1]), F.xxhash64(first, *inner))

        return F.transform(F.slice(pairs, F.lit(1), F.greatest(F.size(pairs) - PAIRS, F.lit(0))), anchor)

    # the last word makes a pair by itself, which belongs to no run
    return given(F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1))), chosen)


def fingerprint(text: Column, anchors: int = ANCHORS) -> Column:
    """The text's fingerprint: an array of anchors, each with its hash and its first place in words.

    Case and white space don't count. A text without anchors, as those of fewer than five words
    are, goes by the hash of all its words; a null text counts as empty. Equal texts have
    equal fingerprints.
    """

    def sketch(words: Column) -> Column:
        def places(hashes: Column) -> Column:
            least = F.slice(F.sort_array(F.array_distinct(F.filter(hashes, lambda h: h.isNotNull()))), 1, anchors)

            def first_places(limit: Column) -> Column:
                near = F.filter(F.sequence(F.lit(0), F.size(hashes) - 1), lambda i: F.get(hashes, i) <= limit)
                found = F.sort_array(F.transform(near, lambda i: F.struct(F.get(hashes, i).alias("hash"), i.alias("place"))))
                return given(found, lambda f: F.filter(f, lambda a, i: (i == 0) | (a["hash"] != F.get(f, i - 1)["hash"])))

            return F.when(F.size(hashes) > 0, given(F.array_max(least), lambda limit: F.when(limit.isNotNull(), first_places(limit))))

        return F.coalesce(
            given(anchor_hashes(words), places), F.array(F.struct(F.xxhash64(words).alias("hash"), F.lit(0).alias("place")))
        )

    return given(words_of(F.lower(text)), sketch)


def likeness(a: Column, b: Column, anchors: int = ANCHORS) -> Column:
    """How much two texts have in common by their fingerprints, from 0 to 1 (the same words).

    It is the share of their anchors that both texts have, estimated from the smallest hashes.
    A shared anchor counts if another one is shifted by as many words, or if it isn't
    shifted at all; so phrases that are scattered over both texts don't.
    """

    def compare(hashes: Column) -> Column:
        def share(union: Column) -> Column:
            def shift(anchor: Column) -> Column:
                return anchor["place"] - F.get(b, F.array_position(hashes, anchor["hash"]).cast("int") - 1)["place"]

            shared = F.filter(a, lambda x: F.array_contains(hashes, x["hash"]) & (x["hash"] <= F.element_at(union, -1)))
            in_line = given(
                F.sort_array(F.transform(shared, shift)),
                lambda s: F.size(F.filter(s, lambda x, i: (x == 0) | (x == F.get(s, i + 1)) | F.coalesce(x == F.get(s, i - 1), F.lit(False)))),
            )
            return in_line / F.size(union)

        return given(F.slice(F.sort_array(F.array_union(a["hash"], hashes)), 1, anchors), share)

    return given(b["hash"], compare)


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: each anchor's hash in hexadecimal digits and its place."""
    return F.array_join(F.transform(fingerprint, lambda a: F.concat_ws("@", F.lower(F.hex(a["hash"])), a["place"])), " ")
