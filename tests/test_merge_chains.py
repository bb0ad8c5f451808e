"""Merge-chain resolution against a brute-force walk, on registries built here
with long chains, cycles, self-targets, dangling targets and orphans."""

from __future__ import annotations

import random

from patientweave.operators.merge_chains import merge_chain_resolution

SCHEMA = "ipp string, statut string, ipp_principal string, date_modification date"


def walk(registry: dict[str, tuple[str | None, str | None]], start: str):
    """Follow targets one step at a time, remembering visited identifiers."""
    visited = [start]
    cur = start
    while True:
        status, target = registry[cur]
        if status == "ACTIF":
            return cur, len(visited) - 1, "resolved"
        if status != "DEPRECIE":
            return None, len(visited) - 1, "unknown_status"
        if target is None:
            return None, len(visited) - 1, "orphan"
        if target not in registry:
            return None, len(visited) - 1, "dangling"
        if target in visited:
            return None, len(visited) - 1, "cycle"
        visited.append(target)
        cur = target


def resolve(spark, registry):
    rows = [(k, s, t, None) for k, (s, t) in registry.items()]
    df = spark.createDataFrame(rows, SCHEMA)
    return {r["ipp"]: (r["root"], r["hops"], r["outcome"]) for r in merge_chain_resolution(df).collect()}


def test_hand_built_cases(spark):
    registry = {
        "A": ("ACTIF", "Z"),  # an active row resolves to itself, whatever its target
        "B": ("DEPRECIE", "A"),
        "C": ("DEPRECIE", "B"),
        "D": ("DEPRECIE", None),
        "E": ("DEPRECIE", "nowhere"),
        "F": ("SUSPENDU", None),
        "G": (None, "A"),
        "S": ("DEPRECIE", "S"),  # self-target
        "P": ("DEPRECIE", "Q"),  # P and Q point at each other
        "Q": ("DEPRECIE", "P"),
        "T": ("DEPRECIE", "P"),  # tail leading into the P-Q cycle
        "U": ("DEPRECIE", "T"),
        "H": ("DEPRECIE", "D"),  # chain ending on an orphan
    }
    got = resolve(spark, registry)
    assert got == {k: walk(registry, k) for k in registry}
    assert got["C"] == ("A", 2, "resolved")
    assert got["U"] == (None, 3, "cycle")
    assert got["S"] == (None, 0, "cycle")


def test_random_functional_graphs(spark):
    rng = random.Random(7)
    registry = {}
    ids = [f"{i:05d}" for i in range(400)]
    for i, key in enumerate(ids):
        roll = rng.random()
        if roll < 0.15:
            registry[key] = ("ACTIF", None)
        elif roll < 0.2:
            registry[key] = ("DEPRECIE", None)
        elif roll < 0.23:
            registry[key] = ("DEPRECIE", "missing" + key)
        elif roll < 0.25:
            registry[key] = ("EN ATTENTE", None)
        else:
            # mostly point forward, which builds long chains; sometimes backward, which closes cycles
            j = i + 1 if rng.random() < 0.9 and i + 1 < len(ids) else rng.randrange(len(ids))
            registry[key] = ("DEPRECIE", ids[j])
    got = resolve(spark, registry)
    assert got == {k: walk(registry, k) for k in registry}


def test_one_long_chain(spark):
    n = 300
    registry = {f"N{i:04d}": ("DEPRECIE", f"N{i + 1:04d}") for i in range(n)}
    registry[f"N{n:04d}"] = ("ACTIF", None)
    got = resolve(spark, registry)
    assert got["N0000"] == (f"N{n:04d}", n, "resolved")
    assert got == {k: walk(registry, k) for k in registry}


def test_cycles_of_many_lengths_with_long_tails(spark):
    registry = {}
    for length in (1, 2, 3, 4, 5, 8, 16, 37):
        ring = [f"R{length:02d}-{i:02d}" for i in range(length)]
        for i, key in enumerate(ring):
            registry[key] = ("DEPRECIE", ring[(i + 1) % length])
        # a tail of 3 * length identifiers leading into the ring, plus a branch off it
        tail = [f"T{length:02d}-{i:03d}" for i in range(3 * length)]
        for i, key in enumerate(tail):
            registry[key] = ("DEPRECIE", tail[i + 1] if i + 1 < len(tail) else ring[length // 2])
        registry[f"B{length:02d}"] = ("DEPRECIE", tail[len(tail) // 2])
    registry["OK"] = ("ACTIF", None)
    got = resolve(spark, registry)
    assert got == {k: walk(registry, k) for k in registry}
