"""Exact 0/1 selection under a budget (knapsack), per group, on Spark.

Maximise the summed value of selected items subject to their summed cost
staying within the budget.  Items with a NULL value or cost, or a value <= 0,
are never selected.  Items with a positive value and a cost <= 0 are always
selected (they add value and free budget); their cost is added back to the
group's capacity.

Method (Dantzig's LP bound with Balas-Zemel core reduction):

1. Per group, if every remaining item fits, all are selected (one aggregation).
2. Otherwise items are ordered by value/cost descending with a range
   partitioning (:mod:`ordering`), and per-partition cost sums locate the
   partition holding the critical item: the first item that no longer fits.
   Only that one partition is scanned row by row to find it.
3. The critical ratio ``r`` gives the LP upper bound ``UB``; the greedy
   prefix, topped up with later items of the crossing partition that still
   fit, gives a feasible value ``LB``.  An item whose reduced value
   ``|value - r * cost|`` exceeds ``UB - LB`` takes its LP decision in every
   optimal solution, so it is fixed by a filter.
4. The few undecided items of each group (the core) are solved exactly, one
   pandas task per group.  Equal items reach it as one row with a count, so a
   building of identical apartments is one item there.  A dynamic program over
   (cost, value) states starts from the greedy set and changes items outwards
   from the critical ratio.  It drops states that another one beats in both,
   and those whose LP bound cannot beat the best set so far.  A state limit can
   bound the work; when it is hit the best feasible set is returned with status
   ``feasible`` and a valid upper bound, never as ``optimal``.
5. Where only some of several equal items are taken, these are the first by id,
   found by distributed positions.

Nothing but per-group scalars and the kinds of items in the core reach a single
task, so a group holding a third of all items is still processed in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .joins import DEFAULT_MAX_BROADCAST_ROWS, broadcast_checked
from ..session import cut_lineage
from .ordering import chunk_offsets, sorted_chunks, with_positions

INF = float("inf")


#: Room for the rounding of summed costs, as a share of the budget.
ROUNDING = 1e-12


def split_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of 1, 2, 4, ... equal items, and a rest, that can make up any number of them.

    Returns each piece's item and its size.
    """
    item, size = [], []
    for i, n in enumerate(counts):
        piece = 1
        while n > 0:
            item.append(i)
            size.append(min(piece, n))
            n, piece = n - piece, 2 * piece
    return np.array(item, dtype=np.int64), np.array(size, dtype=np.int64)


def solve_exact(values: np.ndarray, costs: np.ndarray, capacity: float, rel_gap: float = 0.0,
                node_limit: int | None = None, counts: np.ndarray | None = None) -> tuple[np.ndarray, float, float, str]:
    """Dynamic program for a small knapsack with non-negative values and costs.

    Returns (take, best value, upper bound, status).  ``take`` says how many of
    each item are taken when ``counts`` says how many there are, else it is a
    mask.  Status is ``optimal`` when no state was cut for the gap,
    ``within_gap`` when states that could not beat the best set by more than
    ``rel_gap`` were cut (the bound accounts for them), and ``feasible`` when
    ``node_limit`` states had been made (the bound is the LP bound).
    """
    values, costs = np.asarray(values, dtype=float), np.asarray(costs, dtype=float)
    take = np.zeros(len(values), dtype=np.int64)
    item, size = split_counts(np.ones(len(values), dtype=np.int64) if counts is None else counts)
    v, w = values[item] * size, costs[item] * size
    ratio = np.divide(v, w, out=np.full(len(v), INF), where=w > 0)
    order = np.argsort(-ratio, kind="stable")
    item, size, v, w, ratio = item[order], size[order], v[order], w[order], ratio[order]

    spent = np.cumsum(w)
    start = left = right = int(np.searchsorted(spent, capacity, "right"))  # pieces before it are taken at first
    state_w, state_v = np.array([w[:left].sum()]), np.array([v[:left].sum()])
    best, best_at, cut, made = float(state_v[0]), (0, 0), -INF, 0
    root = best + (max(capacity - state_w[0], 0.0) * ratio[right] if right < len(v) else 0.0)
    steps: list[tuple[int, np.ndarray, np.ndarray]] = []  # piece changed, state before, whether it was changed
    proven = True
    while len(state_w) and (left > 0 or right < len(v)):
        add = left == 0 or right < len(v) and len(steps) % 2 == 0
        piece, sign = (right, 1) if add else (left - 1, -1)
        left, right = (left, right + 1) if add else (left - 1, right)
        both_w = np.concatenate([state_w, state_w + sign * w[piece]])
        both_v = np.concatenate([state_v, state_v + sign * v[piece]])
        order = np.lexsort((-both_v, both_w))
        both_w, both_v = both_w[order], both_v[order]
        better = np.concatenate([[True], both_v[1:] > np.maximum.accumulate(both_v)[:-1]])
        both_w, both_v, order = both_w[better], both_v[better], order[better]
        fits = int(np.searchsorted(both_w, capacity, "right"))
        if fits and both_v[fits - 1] > best:
            best, found = float(both_v[fits - 1]), fits - 1
        else:
            found = None
        gain = ratio[right] if right < len(v) else 0.0
        loss = ratio[left - 1] if left > 0 else INF
        room = capacity - both_w
        with np.errstate(invalid="ignore"):
            bound = both_v + np.where(room >= 0, np.where(room > 0, room * gain, 0.0), room * loss)
        keep = bound > best + 1e-12 * max(1.0, abs(best))
        if rel_gap > 0:
            near = keep & (bound * (1.0 - rel_gap) <= best)
            cut = max(cut, bound[near].max(initial=-INF))
            keep &= ~near
        if found is not None:
            keep[found] = True  # to read the set back
        n = len(state_w)
        steps.append((piece, (order % n)[keep].astype(np.int32), (order >= n)[keep]))
        if found is not None:
            best_at = len(steps), int(keep[:found].sum())
        state_w, state_v = both_w[keep], both_v[keep]
        made += len(state_w)
        if node_limit is not None and made > node_limit:
            proven = False
            break

    np.add.at(take, item[:start], size[:start])
    step, at = best_at
    for piece, before, changed in reversed(steps[:step]):
        if changed[at]:
            take[item[piece]] += size[piece] if piece >= start else -size[piece]
        at = before[at]
    if not proven:
        bound, status = max(root, best), "feasible"
    elif cut > best:
        bound, status = float(cut), "within_gap"
    else:
        bound, status = best, "optimal"
    return take if counts is not None else take > 0, best, bound, status


@dataclass
class Selection:
    """Per-item flags and a per-group report of one budgeted selection."""

    flags: DataFrame
    report: DataFrame


def select_within_budget(items: DataFrame, budget: float | str, groups: Sequence[str], id_col: str,
                         value_col: str, cost_col: str, flag_col: str = "portfolio",
                         rel_gap: float = 0.0, node_limit: int | None = None,
                         max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> Selection:
    """Flag the value-maximising set of items within ``budget`` in every group.

    ``budget`` is a number, or the name of a column holding each group's
    budget (constant within a group), so several budgets can be solved in one
    pass by making the budget part of the group.

    ``id_col`` must be unique within a group.  The report has, per group:
    objective, spend, n_selected, upper_bound and status (``optimal`` when
    proven, ``within_gap`` when proven within ``rel_gap``, else ``feasible``),
    plus the core size.
    """
    groups = list(groups)
    # every branch below reads the items: materialise them once
    items = cut_lineage(items)
    if not groups:
        items = items.withColumn("_group", F.lit(0))
        grp = ["_group"]
    else:
        grp = groups
    v, w = F.col(value_col), F.col(cost_col)
    known = v.isNotNull() & w.isNotNull()
    forced_cond = known & (v > 0) & (w <= 0)
    open_cond = known & (v > 0) & (w > 0)

    # capacity per group after the always-selected items
    forced_cost = items.where(forced_cond).groupBy(*grp).agg(F.sum(w).alias("_forced_cost"))
    limit = F.col(budget) if isinstance(budget, str) else F.lit(float(budget))
    caps = (items.where(open_cond).groupBy(*grp).agg(F.max(limit.cast("double")).alias("_budget"))
            .join(forced_cost, grp, "left")
            .withColumn("_cap", F.col("_budget") * (1 + ROUNDING) - F.coalesce(F.col("_forced_cost"), F.lit(0.0))))
    # one count bounds every per-group table below (at most one row per group)
    caps = caps.select(*grp, "_cap").persist()
    n_groups = caps.count()

    def per_group(df: DataFrame) -> DataFrame:
        return F.broadcast(df) if n_groups <= max_broadcast_rows else df

    caps = per_group(caps)
    opened = items.where(open_cond).join(caps, grp, "inner")
    cand = opened.where(w <= F.col("_cap"))
    too_big = opened.where(w > F.col("_cap")).withColumn(flag_col, F.lit(0))
    totals = per_group(cand.groupBy(*grp).agg(F.sum(w).alias("_open_cost")))
    cand = cand.join(totals, grp, "inner")
    rest = items.where(~open_cond | open_cond.isNull()).withColumn(
        flag_col, F.when(forced_cond, F.lit(1)).otherwise(F.lit(0)))
    # groups where every open item fits: all selected
    fits = cand.where(F.col("_open_cost") <= F.col("_cap")).withColumn(flag_col, F.lit(1))
    over = cand.where(F.col("_open_cost") > F.col("_cap")).drop("_open_cost")

    ratio = (v / w).alias("_ratio")
    keyed = sorted_chunks(over.withColumn("_ratio", ratio),
                          [F.col("_ratio").desc(), F.col(id_col).asc()], grp)
    chunks = chunk_offsets(keyed, grp, {"cw": w, "cv": v}).join(caps, grp, "inner")
    crossing = chunks.where((F.col("_before_cw") <= F.col("_cap")) &
                            (F.col("_before_cw") + F.col("cw") > F.col("_cap")))
    # one row per (group, partition) chunk: at most partitions + groups rows
    chunk_bound = keyed.rdd.getNumPartitions() + n_groups
    crossing = crossing.select(*grp, "_pid", "_before_cw", "_before_cv", (F.col("_first") + F.col("_n") - 1).alias("_last"))
    crossing = F.broadcast(crossing) if chunk_bound <= max_broadcast_rows else crossing
    in_chunk = keyed.join(crossing, [*grp, "_pid"], "inner")
    run = Window.partitionBy(*grp, "_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    in_chunk = in_chunk.withColumns({"_run_w": F.sum(w).over(run), "_run_v": F.sum(v).over(run)})
    # a chunk's total may cross the limit where its running sum, rounded otherwise, does not: its last item is critical then
    crit = (in_chunk.where((F.col("_before_cw") + F.col("_run_w") > F.col("_cap")) | (F.col("_mid") == F.col("_last")))
            .groupBy(*grp).agg(F.min_by(F.struct(
                F.col("_mid").alias("crit_mid"), F.col("_ratio").alias("r"),
                (F.col("_before_cw") + F.col("_run_w") - w).alias("w_prefix"),
                (F.col("_before_cv") + F.col("_run_v") - v).alias("v_prefix"),
                F.col("_cap").alias("cap")), F.col("_mid")).alias("c"))
            .select(*grp, "c.*"))
    crit = crit.withColumn("ub", F.col("v_prefix") + (F.col("cap") - F.col("w_prefix")) * F.col("r"))

    # A better feasible value: the greedy prefix topped up with later items of
    # the crossing partition that still fit.  Only that one partition per group
    # is read, in order, by one pandas task per group.
    grp_types = dict(items.dtypes)
    grp_schema = ", ".join(f"{g} {grp_types[g]}" for g in grp)

    def fill(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_mid")
        first = pdf.iloc[0]
        residual = float(first["cap"]) - float(first["w_prefix"])
        lb = float(first["v_prefix"])
        after = pdf[pdf["_mid"] > first["crit_mid"]]
        for cost, val in zip(after["_w"].to_numpy(dtype=float), after["_v"].to_numpy(dtype=float)):
            if cost <= residual:
                residual -= cost
                lb += val
        return pd.DataFrame([[*first[grp].tolist(), lb]], columns=[*grp, "_lb"])

    filled = (in_chunk.join(crit.select(*grp, "crit_mid", "cap", "w_prefix", "v_prefix"), grp, "inner")
              .select(*grp, "_mid", v.alias("_v"), w.alias("_w"), "crit_mid", "cap", "w_prefix", "v_prefix")
              .groupBy(*grp).applyInPandas(fill, f"{grp_schema}, _lb double"))
    crit = crit.join(filled, grp, "left").withColumn(
        "gap", F.col("ub") - F.greatest(F.col("v_prefix"), F.coalesce(F.col("_lb"), F.col("v_prefix")))
    ).drop("_lb")
    crit = per_group(crit.persist())

    rc = v - F.col("r") * w
    tol = F.col("gap") * F.lit(1 + 1e-9) + F.lit(1e-12)
    classified = keyed.drop("_cap").join(crit, grp, "inner").withColumn(
        "_class", F.when((F.col("_mid") < F.col("crit_mid")) & (rc > tol), F.lit(1))
        .when((F.col("_mid") >= F.col("crit_mid")) & (-rc > tol), F.lit(0))
        .otherwise(F.lit(-1)))

    # the sums by chunk may round below the limit where the total was above it: all fits then
    within = keyed.join(crit.select(*grp), grp, "left_anti").withColumn(flag_col, F.lit(1))

    fixed = classified.where(F.col("_class") == 1).groupBy(*grp).agg(
        F.sum(w).alias("_fixed_w"), F.sum(v).alias("_fixed_v"))
    core = (classified.where(F.col("_class") == -1)
            .join(fixed, grp, "left")
            .withColumn("_core_cap", F.col("cap") - F.coalesce(F.col("_fixed_w"), F.lit(0.0)))
            .groupBy(*grp, v.alias("_v"), w.alias("_w"))
            .agg(F.count(F.lit(1)).alias("_n"), F.first("_core_cap").alias("_core_cap")))

    out_schema = f"{grp_schema}, _v double, _w double, _n long, _take long, _status string, _core_best double, " \
                 f"_core_bound double, _core_n long"

    def solve_group(pdf: pd.DataFrame) -> pd.DataFrame:
        take, best, bound, status = solve_exact(pdf["_v"].to_numpy(), pdf["_w"].to_numpy(), float(pdf["_core_cap"].iloc[0]),
                                                rel_gap, node_limit, pdf["_n"].to_numpy())
        return pdf.drop(columns="_core_cap").assign(_take=take, _status=status, _core_best=best, _core_bound=bound, _core_n=pdf["_n"].sum())

    core = core.withColumns({"_v": F.col("_v").cast("double"), "_w": F.col("_w").cast("double")})
    solved = core.groupBy(*grp).applyInPandas(solve_group, out_schema).persist()
    kinds = [*grp, "_v", "_w"]
    picks = broadcast_checked(solved.select(*kinds, "_n", "_take"), persist=False)
    decided = classified.withColumns({"_v": v.cast("double"), "_w": w.cast("double")}).join(picks, kinds, "left")
    some = decided.where("_class = -1 and _take > 0 and _take < _n")
    place = F.lit(None).cast("long")
    if not solved.where("_take > 0 and _take < _n").isEmpty():
        ranked = with_positions(some.select(*kinds, id_col), [F.col(id_col).asc()], kinds, "_place")
        decided, place = decided.join(ranked.select(*grp, id_col, "_place"), [*grp, id_col], "left"), F.col("_place")
    taken = (F.col("_take") == F.col("_n")) | (place <= F.col("_take"))
    decided = decided.withColumn(flag_col, F.when(F.col("_class") == -1, F.coalesce(taken.cast("int"), F.lit(0))).otherwise(F.col("_class")))

    cols = items.columns
    flags = (rest.select(*cols, flag_col)
             .unionByName(fits.select(*cols, flag_col))
             .unionByName(within.select(*cols, flag_col))
             .unionByName(too_big.select(*cols, flag_col))
             .unionByName(decided.select(*cols, flag_col)))

    status = solved.groupBy(*grp).agg(F.first("_status").alias("_status"),
                                      F.first("_core_bound").alias("_core_bound"),
                                      F.first("_core_best").alias("_core_best"),
                                      F.first("_core_n").alias("core_size"))
    chosen = flags.where(F.col(flag_col) == 1).groupBy(*grp).agg(
        F.sum(v).alias("objective"), F.sum(w).alias("spend"), F.count(F.lit(1)).alias("n_selected"))
    all_groups = items.select(*grp).distinct()
    report = (all_groups.join(chosen, grp, "left").join(status, grp, "left")
              .select(*grp,
                      F.coalesce("objective", F.lit(0.0)).alias("objective"),
                      F.coalesce("spend", F.lit(0.0)).alias("spend"),
                      F.coalesce("n_selected", F.lit(0)).cast("long").alias("n_selected"),
                      F.coalesce("_status", F.lit("optimal")).alias("status"),
                      F.coalesce("core_size", F.lit(0)).cast("long").alias("core_size"),
                      "_core_best", "_core_bound"))
    # a proven group's bound is its objective; otherwise the solver's bound on
    # the core replaces the core's achieved value
    report = report.withColumn(
        "upper_bound",
        F.when((F.col("status") == "optimal") | F.col("_core_bound").isNull(), F.col("objective"))
        .otherwise(F.col("objective") - F.col("_core_best") + F.col("_core_bound"))
    ).drop("_core_best", "_core_bound")
    if not groups:
        flags = flags.drop("_group")
        report = report.drop("_group")
    return Selection(flags, report)
