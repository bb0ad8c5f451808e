"""Plain restatements of what the corpus operators return, one loop per rule."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def crc(ids):
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def nearest(rows, k):
    """rows: (vec_id, vector), identifiers distinct."""
    fixed = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in fixed:
        if q % 100 == 0:
            scores = [(-sum(a * b for a, b in zip(fixed[q], v)), i) for i, v in fixed.items() if i != q]
            out += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def token_ids(path, texts, end_id):
    encodings = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [[*x.ids, end_id] for x in encodings]


def token_digests(path, rows, end_id):
    out, start = [], 0
    rows = sorted(rows)
    for (doc_id, _), ids in zip(rows, token_ids(path, [t for _, t in rows], end_id)):
        out.append((doc_id, start, len(ids), crc(ids)))
        start += len(ids)
    return out


def site_rates(rows):
    """rows: (doc_id, host, section, evidence). The rate of each document's section without the document."""
    overall = sum(e for *_, e in rows) / len(rows)
    inclusive, without = {(): overall}, {i: overall for i, *_ in rows}
    for depth in (1, 2):
        groups = defaultdict(list)
        for row in rows:
            groups[row[1 : 1 + depth]].append(row)
        between = chances = 0.0
        for key, members in groups.items():
            n, prior = len(members), inclusive[key[:-1]]
            good = sum(e for *_, e in members)
            between += ((good - n * prior) ** 2 / n - prior * (1 - prior)) / len(rows)
            chances += prior * (1 - prior) / len(groups)
        weight = max(1.0, chances / between - 1) if between > 0 else len(rows)
        for key, members in groups.items():
            good = sum(e for *_, e in members)
            inclusive[key] = (good + weight * inclusive[key[:-1]]) / (len(members) + weight)
            for i, *_, e in members:
                without[i] = (good - e + weight * without[i]) / (len(members) - 1 + weight)
    return without


def notices(rows):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    out = []
    for doc_id, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        labels = ",".join(sorted({label for _, label in places}))
        out.append((doc_id, len(found), len(places), min(starts, default=None), max(starts, default=None), labels))
    return sorted(out)


def measures(rows):
    out = []
    for doc_id, text in rows:
        found = words(text)
        windows = [tuple(found[i : i + 3]) for i in range(len(found) - 2)]
        times = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        seen, dup_lines = set(), 0
        for line in (text or "").split("\n"):
            if words(line):
                dup_lines += line in seen
                seen.add(line)
        failed = len(found) < 50 or 100 * len(repeated) > 50 * len(found)
        out.append((doc_id, len(found), sum(map(len, found)), sum(c in "#*$%&|<>" for c in text or ""), dup_lines, len(repeated), failed))
    return sorted(out)


def fingerprint(text):
    found = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 4]) for i in range(max(1, len(found) - 3))] if found else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_groups(rows, max_bits=4):
    prints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    root = {doc_id: doc_id for doc_id, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(prints):
        for b, y in prints[:i]:
            if (x ^ y).bit_count() <= max_bits:
                lo, hi = sorted((find(a), find(b)))
                root[hi] = lo
    return sorted((doc_id, f"{x:016x}", find(doc_id)) for doc_id, x in prints)


def without_repeats(rows, window):
    first = {}
    for doc_id, text in sorted(rows):
        found = words(text)
        for i in range(len(found) - window + 1):
            first.setdefault(tuple(found[i : i + window]), doc_id)
    out = []
    for doc_id, text in rows:
        found = words(text)
        gone = set()
        for i in range(len(found) - window + 1):
            if first[tuple(found[i : i + window])] < doc_id:
                gone.update(range(i, i + window))
        kept = " ".join(w for i, w in enumerate(found) if i not in gone)
        out.append((doc_id, len(found), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out)


def check_packing(pieces, ids, window):
    """pieces: (doc_id, start, length, crc, doc_tokens, sequence_id, offset); ids: by document. Returns the share of padding."""
    of_doc, of_sequence = defaultdict(list), defaultdict(list)
    for doc_id, start, length, checksum, total, sequence, offset in pieces:
        assert length > 0 and total == len(ids[doc_id]) and checksum == crc(ids[doc_id][start : start + length])
        of_doc[doc_id].append((start, length))
        of_sequence[sequence].append((offset, length))
    assert of_doc.keys() == ids.keys()
    for doc_id, parts in [*of_doc.items(), *of_sequence.items()]:
        end = 0
        for start, length in sorted(parts):
            assert start == end
            end += length
    assert all(sum(n for _, n in parts) == len(ids[d]) for d, parts in of_doc.items())
    sizes = [sum(n for _, n in parts) for parts in of_sequence.values()]
    assert max(sizes) <= window
    return sum(0 if n & n - 1 == 0 else window - n for n in sizes) / sum(sizes)
