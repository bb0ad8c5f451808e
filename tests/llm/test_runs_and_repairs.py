"""Periodic runs, conversation repair and fingerprints against plain restatements, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from patientweave.llm.conversation_repair import cheapest_edits, repair_report, repaired_messages
from patientweave.llm.periodic_runs import collapse, collapse_runs
from patientweave.llm.syncmers import anchor_hashes, fingerprint, given, likeness, written


def plain_runs(words, shortest):
    """Every period is tried at every place."""
    found, n = [], len(words)
    for q in range(1, n // 2 + 1):
        start = 0
        while start + q < n:
            end = start
            while end + q < n and words[end] == words[end + q]:
                end += 1
            run = words[start : end + q]
            if len(run) >= max(shortest, 2 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, len(run), q))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_are_those_of_a_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        words = [rng.choice("abcd"[: rng.randint(1, 4)]) for _ in range(rng.randint(0, 60))]
        if rng.random() < 0.5 and words:
            start, period = rng.randrange(len(words)), rng.randint(1, 12)
            for i in range(start + period, len(words)):
                words[i] = words[i - period]
        shortest = rng.choice([2, 5, 12])
        text, runs = collapse(" ".join(words), shortest)
        assert runs == plain_runs(words, shortest)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert text == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_odd_documents(spark):
    loop = "go  round\nand "
    rows = [(1, loop * 5), (1, loop * 5), (2, None), (3, ""), (None, "x " * 12), (4, "x " * 11), (5, " ".join(map(str, range(40_000))) + " end" * 30_000)]
    df = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, runs string")
    found = sorted(((r.doc_id, r.text[-12:], [tuple(x) for x in r.runs]) for r in collapse_runs(df).collect()), key=str)
    assert found == [
        (1, "go round and", [(0, 15, 3)]), (1, "go round and", [(0, 15, 3)]), (2, "", []), (3, "", []), (4, " x x x x x x", []),
        (5, "98 39999 end", [(40_000, 30_000, 1)]), (None, "x", [(0, 12, 1)]),
    ]
    assert collapse_runs(df.where("false")).count() == 0


def plain_edits(messages):
    """The cheapest edits among all with up to two new messages, by trying them."""
    best = None

    def go_on(at, roles, cost, audit):
        nonlocal best
        if (best and cost > best[0]) or not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if at == len(messages):
            if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, audit) < best):
                best = (cost, audit)
        else:
            initial, must_go, cut_off = messages[at]
            go_on(at + 1, roles, cost + 2, audit + "D")
            if not must_go:
                go_on(at + 1, roles + (initial if initial in "sua" else "?"), cost + 5 * cut_off, audit + "K")
                for role in "ua":
                    go_on(at + 1, roles + role, cost + 5 * cut_off + 1, audit + "R")
        if audit.count("I") < 2:
            for role in "ua":
                go_on(at, roles + role, cost + 5, audit + "I")

    go_on(0, "", 0, "")
    return best


@pytest.mark.parametrize("block", [2, 32])
def test_edits_are_the_cheapest(monkeypatch, block):
    monkeypatch.setattr("patientweave.llm.conversation_repair.BLOCK", block)
    rng = random.Random(block)
    for _ in range(200):
        messages = [(rng.choice("suuaat"), rng.random() < 0.15, rng.random() < 0.2) for _ in range(rng.randint(0, 6))]
        assert cheapest_edits(messages) == plain_edits(messages)


def plain_report(rows):
    """rows: (turn, role, text) of one conversation, in order."""
    seen, messages, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        fault = None
        if not re.search("[^ \t-\r]", text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.rstrip(" \t\n\x0b\f\r")[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        messages.append((role[0], fault in ("blank", "duplicate"), fault == "truncated"))
    turns = {turn for turn, *_ in rows if turn is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a[1][0] + b[1][0] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit = plain_edits(messages)
    kept, left = [], iter(rows)
    for letter in audit:
        _, role, text = next(left)
        if letter != "D":
            last = kept[-1][0] if kept else ""
            kept.append((role if letter == "K" else "assistant" if last == "user" else "user", text))
    digest = hashlib.sha256("\n".join(f"{role}:{text}" for role, text in kept).encode()).hexdigest()
    return (gaps, *faults.values(), illegal, cost, audit, digest), kept


def test_conversations_are_repaired_as_in_a_plain_search(spark):
    """The messages are made up, most with faults."""
    rng = random.Random(9)
    talks = {}
    for conv_id in [*range(60), None]:
        turns = sorted(rng.sample(range(9), rng.randint(1, 6)))
        text = lambda: rng.choice(["Yes.", "No!\n", "Why?", "cut", "", " \t", "é.\x85", " "])
        talks[conv_id] = [(turn, rng.choice(["system", "user", "user", "assistant", "assistant", "tool"]), text()) for turn in turns]
    talks[3][0] = (None, *talks[3][0][1:])
    rows = [(conv_id, *row, "clash") for conv_id, talk in talks.items() for row in talk]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, flaw string").repartition(4)
    want = {conv_id: plain_report(talk) for conv_id, talk in talks.items()}
    assert {r[0]: tuple(r)[1:] for r in repair_report(df).collect()} == {conv_id: report for conv_id, (report, _) in want.items()}
    messages = {}
    for r in sorted(repaired_messages(df).collect(), key=lambda r: r.place):
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    assert messages == {conv_id: kept for conv_id, (_, kept) in want.items() if kept}
    assert repair_report(df.where("false")).count() == 0
    nulls = spark.createDataFrame([(1, None, None, None)], "conv_id long, turn long, role string, text string")
    assert repair_report(nulls).first()[1:8] == (0, 1, 0, 0, 0, 2, "D")


def test_anchors_are_closed_syncmers(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghijkl", k=rng.randint(0, 40))) for _ in range(50)]
    df = spark.createDataFrame([(t.split(),) for t in texts], "words array<string>")
    pairs = F.expr("transform(words, (w, i) -> xxhash64(w, get(words, i + 1)))")
    for words, pairs, hashes in df.select("words", pairs, given(F.col("words"), anchor_hashes)).collect():
        runs = [pairs[i : i + 4] for i in range(len(words) - 4)]
        assert [h is not None for h in hashes] == [min(run) in (run[0], run[3]) for run in runs]


def test_fingerprints_tell_edited_texts_from_others(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join("".join(rng.choices("abdeilnorst", k=5)) for _ in range(n))
    text, other = prose(400), prose(400)
    moved = " ".join(text.split()[200:] + text.split()[:200])
    pairs = {"same": (text, text.upper().replace(" ", "\n")), "other": (text, other), "half": (text, text[:1200] + other[:1200]), "moved": (text, moved)}
    pairs |= {"nothing": (None, " "), "short": ("a b", "A  b"), "not short": ("a b", "a c"), "empty": ("", text), "again": ("x " * 90, "x " * 70)}
    df = spark.createDataFrame([(name, *texts) for name, texts in pairs.items()], "name string, a string, b string")
    prints = df.select("name", *[fingerprint(F.col(c)).alias(c) for c in "ab"])
    rows = prints.select("name", likeness(F.col("a"), F.col("b")).alias("near"), *[written(F.col(c)).alias(c) for c in "ab"]).collect()
    near, same = {r.name: r.near for r in rows}, {r.name for r in rows if r.a == r.b}
    assert same == {"same", "nothing", "short", "again"} and all(near[name] == 1 for name in same)
    assert near["other"] == near["not short"] == near["empty"] == 0 and 0.15 < near["half"] < 0.55 and near["moved"] > 0.9
