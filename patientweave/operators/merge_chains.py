"""Following merge targets through any number of hops.

The registry forms a functional graph: each deprecated identifier with a
registered target has exactly one outgoing edge. Every start either reaches a
terminal row (active, orphan, dangling target or unknown status) or runs into a
cycle. Both phases use pointer jumping, so the number of distributed joins
grows with the logarithm of the longest chain, not with its length, and no
depth limit is needed.

1. Chains. Each pending identifier keeps a pointer and a hop count; one join per
   round replaces the pointer by the pointer's pointer and adds the counts, so
   the distance covered doubles every round. A pointer that lands on a
   finished row inherits its outcome. A round in which nothing finishes proves
   that everything still pending feeds a cycle.
2. Cycles. On the remaining identifiers, jump tables for 2^k steps locate the
   cycle each one enters, label the cycle by its smallest identifier, measure its
   length and binary-search the length of the tail leading to it.

Every round's new rows are checkpointed to the shared checkpoint folder, which
cuts the lineage and survives the loss of executors; a round writes only the
rows still walking, not the whole registry.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientweave.functions import clean as C
from patientweave.session import ensure_checkpoint_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def _initial_state(registry: DataFrame) -> DataFrame:
    """Per identifier: terminal outcome if the walk stops there, else the first move.

    Only deprecated rows with a target are joined with the registry; the many rows
    without one would all meet in one partition.
    """
    moves = (F.col("statut") == C.DEPRECATED) & F.col("ipp_principal").isNotNull()
    moves = F.coalesce(moves, F.lit(False))
    ends = registry.where(~moves).select(
        "ipp",
        F.lit(None).cast("string").alias("nxt"),
        F.lit(0).alias("hops"),
        F.when(F.col("statut") == C.ACTIVE, F.lit("resolved"))
        .when(F.col("statut") == C.DEPRECATED, F.lit("orphan"))
        .otherwise(F.lit("unknown_status"))
        .alias("outcome"),
        F.when(F.col("statut") == C.ACTIVE, F.col("ipp")).alias("root"),
    )
    known = registry.select(F.col("ipp").alias("known"))
    starts = registry.where(moves).join(known, F.col("ipp_principal") == F.col("known"), "left")
    found = F.col("known").isNotNull()
    return ends.unionByName(
        starts.select(
            "ipp",
            F.when(found, F.col("ipp_principal")).alias("nxt"),
            F.when(found, F.lit(1)).otherwise(F.lit(0)).alias("hops"),
            F.when(~found, F.lit("dangling")).alias("outcome"),
            F.lit(None).cast("string").alias("root"),
        )
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _jump_round(pending: DataFrame, done: DataFrame) -> DataFrame:
    """One pointer-jumping round: each pending row looks up the row its pointer
    names, finished or pending, and takes over its pointer and hop count."""
    lookup = done.unionByName(pending).select(
        F.col("ipp").alias("l_ipp"),
        F.col("nxt").alias("l_nxt"),
        F.col("hops").alias("l_hops"),
        F.col("outcome").alias("l_outcome"),
        F.col("root").alias("l_root"),
    )
    p = pending.alias("p")
    return p.join(lookup, F.col("p.nxt") == F.col("l_ipp"), "inner").select(
        F.col("p.ipp").alias("ipp"),
        F.when(F.col("l_outcome").isNull(), F.col("l_nxt")).alias("nxt"),
        (F.col("p.hops") + F.col("l_hops")).alias("hops"),
        F.col("l_outcome").alias("outcome"),
        F.col("l_root").alias("root"),
    )


def _labels_settled(jump: DataFrame, edges: DataFrame) -> bool:
    """True when every identifier reached by ``jump`` has the same smallest
    identifier as its successor."""
    reached = jump.select(F.col("to").alias("ipp")).distinct()
    labels = jump.join(reached, "ipp", "left_semi").select("ipp", "low")
    pairs = edges.join(labels, "ipp", "inner").join(
        labels.select(F.col("ipp").alias("nxt"), F.col("low").alias("next_low")), "nxt", "inner"
    )
    return pairs.where(F.col("low") != F.col("next_low")).limit(1).count() == 0


def _resolve_cycles(edges: DataFrame, n: int) -> DataFrame:
    """Outcome 'cycle' for identifiers that feed a cycle.

    ``edges`` holds (ipp, nxt) for these identifiers only, closed under ``nxt``.
    hops counts the distinct identifiers visited minus one: the tail length
    plus the cycle length, minus one.
    """
    # jump[k]: identifier reached after 2^k steps; low[k]: smallest identifier
    # among the first 2^k visited. Doubling stops once the set reached after
    # 2^k steps no longer shrinks (then no tail node is left in it: the longest
    # tail is at most 2^k) and every cycle node carries the same smallest
    # identifier as its successor (then 2^k covers every whole cycle). n steps
    # always suffice, which bounds the number of levels.
    max_levels = max(1, math.ceil(math.log2(n))) if n > 1 else 1
    jump = [_checkpoint(edges.select("ipp", F.col("nxt").alias("to"), F.col("ipp").alias("low")))]
    reached = jump[0].select("to").distinct().count()
    while len(jump) <= max_levels:
        prev = jump[-1]
        step = prev.alias("a").join(
            prev.alias("b"), F.col("a.to") == F.col("b.ipp"), "inner"
        ).select(
            F.col("a.ipp").alias("ipp"),
            F.col("b.to").alias("to"),
            F.least(F.col("a.low"), F.col("b.low")).alias("low"),
        )
        jump.append(_checkpoint(step))
        now = jump[-1].select("to").distinct().count()
        if now == reached and _labels_settled(jump[-1], edges):
            break
        reached = now
    levels = len(jump) - 1
    far = jump[-1]  # beyond the longest tail: always on the cycle
    on_cycle = far.select(F.col("to").alias("ipp")).distinct()
    labels = far.join(on_cycle, "ipp", "left_semi").select("ipp", F.col("low").alias("label"))
    lengths = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cycle_len"))
    cycle_flag = on_cycle.select("ipp", F.lit(True).alias("on_cycle"))

    # Binary search of the tail: largest number of steps that stays off the cycle.
    # Each step reads one (already checkpointed) jump table once, so the steps
    # form one plan that grows linearly and is checkpointed once at the end.
    search = edges.select("ipp").join(cycle_flag, "ipp", "left").select(
        "ipp",
        F.col("ipp").alias("cur"),
        F.lit(0).cast("long").alias("tail"),
        F.coalesce(F.col("on_cycle"), F.lit(False)).alias("start_on_cycle"),
    )
    for k in range(levels - 1, -1, -1):
        table = jump[k].join(
            cycle_flag.select(F.col("ipp").alias("to"), "on_cycle"), "to", "left"
        ).select(F.col("ipp").alias("j_ipp"), F.col("to").alias("j_to"), F.col("on_cycle").alias("j_on"))
        stay = F.col("start_on_cycle") | F.col("j_on").isNotNull()
        search = search.join(table, F.col("cur") == F.col("j_ipp"), "inner").select(
            "ipp",
            F.when(stay, F.col("cur")).otherwise(F.col("j_to")).alias("cur"),
            F.when(stay, F.col("tail")).otherwise(F.col("tail") + F.lit(2**k)).alias("tail"),
            "start_on_cycle",
        )
    search = _checkpoint(search)
    tails = search.select(
        "ipp", F.when(F.col("start_on_cycle"), F.lit(0)).otherwise(F.col("tail") + 1).alias("tail")
    )
    entry_label = far.select("ipp", F.col("to").alias("entry")).join(
        labels.select(F.col("ipp").alias("entry"), "label"), "entry", "inner"
    )
    return (
        tails.join(entry_label, "ipp", "inner")
        .join(lengths, "label", "inner")
        .select(
            "ipp",
            F.lit(None).cast("string").alias("root"),
            (F.col("tail") + F.col("cycle_len") - 1).cast("int").alias("hops"),
            F.lit("cycle").alias("outcome"),
        )
    )


def merge_chain_resolution(registry: DataFrame, cycles: bool = True) -> DataFrame:
    """Per registered identifier: the active root its merge chain reaches, the
    number of hops, and the outcome (resolved, orphan, dangling, unknown_status
    or cycle). ``registry`` is the latest row per identifier.

    Finished rows never change, so each round rewrites only the rows still
    walking and looks up only rows that some target names. Without ``cycles``,
    identifiers that feed a cycle are left out.
    """
    spark = registry.sparkSession
    ensure_checkpoint_dir(spark)
    state = _checkpoint(_initial_state(registry))
    done_parts = [state.where(F.col("outcome").isNotNull())]
    pending = state.where(F.col("outcome").isNull())
    targets = pending.select(F.col("nxt").alias("ipp")).distinct()
    named = _checkpoint(done_parts[0].join(targets, "ipp", "left_semi"))
    left = None
    while True:
        moved = _checkpoint(_jump_round(pending, _union([named, *done_parts[1:]])))
        counts = moved.agg(
            F.sum(F.when(F.col("outcome").isNull(), 1).otherwise(0)).alias("pending"),
            F.count(F.lit(1)).alias("moved"),
        ).first()
        left, finished = counts["pending"] or 0, (counts["moved"] or 0) - (counts["pending"] or 0)
        done_parts.append(moved.where(F.col("outcome").isNotNull()))
        pending = moved.where(F.col("outcome").isNull())
        if left == 0 or finished == 0:
            break
    resolved = _union(done_parts).select("ipp", "root", F.col("hops").cast("int").alias("hops"), "outcome")
    if left == 0 or not cycles:
        return resolved
    edges = registry.join(pending.select("ipp"), "ipp", "left_semi").select(
        "ipp", F.col("ipp_principal").alias("nxt")
    )
    return resolved.unionByName(_resolve_cycles(_checkpoint(edges), left))


def merge_chain_profile(chains: DataFrame) -> DataFrame:
    """Identifiers per (outcome, hops)."""
    return chains.groupBy("outcome", "hops").agg(F.count(F.lit(1)).alias("rows"))
