"""Repair of chat structure: the cheapest edits that make roles alternate, by prefix-doubling path ranking.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns may be kept, deleted or given another role, and empty turns inserted. Costs come from
dynamic programming over places between turns. Of the cheapest ways the one whose edit letters come
first in ASCII order wins: the arcs of all cheapest ways are ranked by the next 1, 2, 4, 8, ... letters,
and the path is read off pointers that double in step with the ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readmit.llm.corpus import prepare

#: Turns that one task works on at a time; longer conversations are cut and their parts joined by cost.
BLOCK = 4096
SPACE = r"\x20\x09-\x0D"
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
#: Edit letters in ASCII order.
LETTERS = np.array(["D", "I", "K", "R"])
# What the turns so far end with: nothing, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: What a new or re-roled turn makes of each ending, and what a kept turn (s, u, a, other) does; -1 where it must not stand.
NEXT = np.array([USER, USER, ASSISTANT, USER])
KEPT = np.array([[SYSTEM, -1, -1, -1], [USER, USER, -1, USER], [-1, -1, ASSISTANT, -1], [-1, -1, -1, -1]])
INF = 1 << 40
#: Cost of the end of a conversation: after nothing and after an assistant turn it may stop, else turns are inserted.
FINAL = np.array([0, 2 * INSERT, INSERT, 0])


def _costs(kind, doomed, cut, first, length, ends):
    """Least cost from every place and ending to the end of its run of turns.

    Run ``u`` has ``length[u]`` turns from ``first[u]`` on and one place more; its places start at
    ``first[u] + u``. ``ends`` holds the costs at each run's last place.
    """
    at = first + np.arange(len(first))
    costs = np.empty((len(kind) + len(first), 4), np.int64)
    costs[at + length] = ends
    for back in range(1, int(length.max()) + 1):
        live = np.flatnonzero(length >= back)
        turn, place = (first + length - back)[live], (at + length - back)[live]
        found = np.minimum.reduce(_steps(costs[place + 1], kind[turn], doomed[turn], cut[turn]))
        for _ in range(2):
            found = np.minimum(found, INSERT + found[:, NEXT])
        costs[place] = found
    return costs


def _steps(after, kind, doomed, cut):
    """Costs of deleting, keeping and re-roling a turn, given the costs at the place after it."""
    target = KEPT[kind]
    kept = np.where(target >= 0, np.take_along_axis(after, np.maximum(target, 0), 1), INF)
    barred = np.where(doomed, INF, cut * CUT_OFF)[:, None]
    return DELETE + after, KEEP + barred + kept, REROLE + barred + after[:, NEXT]


def _arcs(kind, doomed, cut, first, length, ends, last):
    """Arcs of all cheapest ways as ``source, letter, target``; a node is a place times four plus an ending."""
    costs = _costs(kind, doomed, cut, first, length, ends)
    at = first + np.arange(len(first))
    place = np.arange(len(kind)) + np.repeat(np.arange(len(first)), length)
    here, after = costs[place], costs[place + 1]
    deleted, kept, reroled = _steps(after, kind, doomed, cut)
    node = place[:, None] * 4 + np.arange(4)
    new = NEXT + np.zeros_like(node)
    inserts = np.concatenate([place, (at + length)[last]])
    grown = inserts[:, None] * 4
    parts = [
        (deleted == here, node, 0, node + 4),
        (INSERT + costs[inserts][:, NEXT] == costs[inserts], grown + np.arange(4), 1, grown + NEXT),
        (kept == here, node, 2, (place[:, None] + 1) * 4 + KEPT[kind]),
        (reroled == here, node, 3, (place[:, None] + 1) * 4 + new),
    ]
    return tuple(np.concatenate(x) for x in zip(*((a[ok], np.full(ok.sum(), letter), b[ok]) for ok, a, letter, b in parts)))


def least_paths(source, letter, target, starts, nodes: int) -> list[np.ndarray]:
    """Arcs of the path with the least letters from each start.

    Arcs that leave one node have different letters, so a node's least arc fixes the way on. Arcs are ranked by
    their next letter first, then by twice as many letters in each pass: the rank of what follows sits at the pointer,
    which then doubles. A path that ends ranks before one that goes on.
    """
    order = np.lexsort((letter, source))
    source, letter, target = source[order], letter[order], target[order]
    stop = len(source)
    rank = np.append(letter + 1, 0)

    def least_from(node):
        low, high = np.searchsorted(source, node), np.searchsorted(source, node, "right")
        return np.where(low < high, low, stop)

    jump, jumps = np.append(least_from(target), stop), []
    while (jump != stop).any():
        jumps.append(jump)
        rank = np.unique(rank * (stop + 5) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    # The ranks now compare whole paths: of the arcs that leave a start the lowest one begins the path.
    best = np.full(nodes, stop)
    by_rank = np.argsort(-rank[:stop], kind="stable")
    best[source[by_rank]] = by_rank
    paths = best[starts][:, None]
    for jump in jumps:
        paths = np.concatenate([paths, jump[paths]], axis=1)
    return [order[path[path != stop]] for path in paths]


def _runs(rows: pd.DataFrame):
    rows = rows.sort_values("pos")
    conv = rows["conv"].to_numpy()
    first = np.flatnonzero(np.append(True, conv[1:] != conv[:-1]))
    return rows, first, np.diff(np.append(first, len(rows))), [rows[c].to_numpy() for c in ("kind", "doomed", "cut")]


def _transfers(rows: pd.DataFrame) -> pd.DataFrame:
    """Cost of getting from each ending before a run of turns to each ending after it."""
    rows, first, length, turns = _runs(rows)
    tables = [_costs(*turns, first, length, np.where(np.arange(4) == t, 0, INF) + np.zeros((len(first), 1), int))[first + np.arange(len(first))]
              for t in range(4)]
    costs = np.stack(tables, axis=2).reshape(len(first), 16)
    return pd.DataFrame({"conv": rows["conv"].to_numpy()[first], "block": rows["block"].iloc[0], "costs": list(costs)})


def _end_costs(runs: pd.DataFrame) -> pd.DataFrame:
    """Cost from the end of each run of one conversation to the conversation's end."""
    runs = runs.sort_values("block", ascending=False)
    end, ends = FINAL, []
    for costs in runs["costs"]:
        ends.append(end)
        end = np.minimum((np.asarray(costs).reshape(4, 4) + end).min(axis=1), INF)
    return pd.DataFrame({"conv": runs["conv"], "block": runs["block"], "ends": ends, "opens": runs["block"] == runs["block"].min(),
                         "closes": runs["block"] == runs["block"].max()})


def _edits(rows: pd.DataFrame) -> pd.DataFrame:
    """The edits of each turn, for every ending (``entry``) that the turns before the run may have."""
    rows, first, length, turns = _runs(rows)
    ends = np.stack([FINAL if e is None else np.asarray(e) for e in rows["ends"].to_numpy()[first]])
    opens, closes = (rows[c].to_numpy()[first].astype(bool) for c in ("opens", "closes"))
    source, letter, target = _arcs(*turns, first, length, ends, closes)
    run = np.concatenate([np.arange(len(first)), np.repeat(np.flatnonzero(~opens), 3)])
    entry = np.concatenate([np.zeros(len(first), int), np.tile([1, 2, 3], (~opens).sum())])
    starts = (first + np.arange(len(first)))[run] * 4 + entry
    out = []
    pos = rows["pos"].to_numpy()
    for path, u, start, came in zip(least_paths(source, letter, target, starts, 4 * (len(rows) + len(first))), run, starts, entry):
        turn = np.minimum(source[path] // 4 - u, first[u] + length[u] - 1)
        made = np.where(letter[path] % 2 == 1, np.array(["", "", "user", "assistant"])[target[path] % 4], "")
        cuts = np.searchsorted(turn, np.arange(first[u], first[u] + length[u] + 1))
        leaves = int(target[path[-1]] % 4) if len(path) else int(start % 4)
        letters = "".join(LETTERS[letter[path]])
        for k in range(length[u]):
            a, b = cuts[k], cuts[k + 1]
            out.append((pos[first[u] + k], came, leaves if k == length[u] - 1 else -1, letters[a:b], list(made[a:b])))
    return pd.DataFrame(out, columns=["pos", "entry", "leaves", "edits", "roles"])


def _entries(runs: pd.DataFrame) -> pd.DataFrame:
    """Follow one conversation through its runs: the ending with which each of them is really entered."""
    exits, state, found = {}, START, []
    for block, entry, leaves in zip(runs["block"], runs["entry"], runs["leaves"]):
        exits.setdefault(block, {})[entry] = leaves
    for block in sorted(exits):
        found.append((runs["conv"].iloc[0], block, state))
        state = exits[block][state]
    return pd.DataFrame(found, columns=["conv", "block", "entry"])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with its fault and its edits.

    Returns ``conv_id, pos, turn, role, text, fault, edits, roles``. ``pos`` orders a conversation's turns by
    ``turn`` (NULL first), ties by role and text. ``fault`` is ``blank`` (no text but white space), ``duplicate`` (role and text stood earlier in
    the conversation), ``truncated`` (the text ends without ``.``, ``!`` or ``?``) or NULL. ``edits`` has the letters of
    inserted turns (I) before the turn and of the turn itself: kept (K), re-roled (R) or deleted (D);
    turns inserted at a conversation's end follow its last turn. ``roles`` gives the role that each edit
    sets, empty for K and D. Blank and duplicate turns are always deleted.

    A NULL role or text counts as one space; rows with a NULL ``conv_id`` form one conversation. Other
    columns are not read. Turns are sorted over the whole cluster and worked on in blocks, so a
    conversation of any length is spread over many tasks.
    """
    prepare(turns.sparkSession)
    role, text = (F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text"))
    keys = ["conv_id", "turn", "role", "text_key", "row"]
    ordered = (turns.select("conv_id", "turn", role, text).withColumns({"text_key": F.sha2("text", 256), "row": F.monotonically_increasing_id()})
               .repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("pos", F.monotonically_increasing_id()).checkpoint())
    firsts = ordered.groupBy("conv_id", "role", "text_key").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("new"))
    blank = ~F.col("text").rlike(f"[^{SPACE}]")
    ended = F.col("text").rlike(rf"[.!?][{SPACE}]*\z")
    # A block never reaches over two partitions of the sorted turns, whose numbers make up the upper bits of pos.
    block = F.shiftright("pos", 33) * (1 << 33) + F.floor(F.col("pos").bitwiseAND(F.lit((1 << 33) - 1)) / BLOCK)
    kind = F.array_position(F.array(*map(F.lit, "sua")), F.substring("role", 1, 1)).cast("int")
    judged = (ordered.select("pos", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), block.cast("bigint").alias("block"), F.when(kind > 0, kind - 1).otherwise(3).alias("kind"), blank.alias("blank"), ended.alias("ended"))
              .join(firsts, "pos", "left").withColumn("doomed", F.col("blank") | F.col("new").isNull())
              .withColumn("cut", ~F.col("doomed") & ~F.col("ended")).checkpoint())
    edits = _edits_of(judged)
    fault = F.when(F.col("blank"), "blank").when(F.col("doomed"), "duplicate").when(F.col("cut"), "truncated")
    return (ordered.join(judged.select("pos", fault.alias("fault")).join(edits, "pos"), "pos")
            .select("conv_id", "pos", "turn", "role", "text", "fault", "edits", "roles"))


def _edits_of(judged: DataFrame) -> DataFrame:
    ends = "conv string, block bigint, ends array<bigint>, opens boolean, closes boolean"
    split = (judged.groupBy("conv").agg(F.min("block").alias("low"), F.max("block").alias("high")).where("low < high").select(F.col("conv").alias("of")))
    parts = judged.join(split, F.col("conv") == F.col("of")).drop("of")
    borders = (parts.groupBy("block").applyInPandas(_transfers, "conv string, block bigint, costs array<bigint>")
               .groupBy("conv").applyInPandas(_end_costs, ends).checkpoint())
    same = (F.col("t.conv") == F.col("b.conv")) & (F.col("t.block") == F.col("b.block"))
    known = (judged.alias("t").join(borders.alias("b"), same, "left")
             .select("t.*", "b.ends", *(F.coalesce(f"b.{c}", F.lit(True)).alias(c) for c in ("opens", "closes"))))
    made = known.groupBy("block").applyInPandas(_edits, "pos bigint, entry int, leaves int, edits string, roles array<string>").checkpoint()
    ways = made.join(parts.select("pos", "conv", "block"), "pos")
    entered = ways.where("leaves >= 0").groupBy("conv").applyInPandas(_entries, "conv string, block bigint, entry int")
    taken = ((F.col("w.conv") == F.col("e.conv")) & (F.col("w.block") == F.col("e.block")) & (F.col("w.entry") == F.col("e.entry")))
    spread = ways.alias("w").join(entered.alias("e"), taken).select("w.pos", "w.edits", "w.roles")
    return made.join(parts.select("pos"), "pos", "left_anti").select("pos", "edits", "roles").unionByName(spread)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_conversations`: faults, cost, edit letters and a digest.

    ``gaps`` counts turn numbers missing between the lowest and the highest, ``illegal`` neighbouring turns whose roles
    may not follow each other. ``repaired_sha256`` covers the repaired turns as ``role:text`` lines. A digest reads its
    text in order, so each conversation streams through one task, a batch of turns at a time.
    """
    lines = F.transform(F.sequence(F.lit(1), F.length("edits")), lambda i: F.struct(F.substring("edits", i, F.lit(1)).alias("edit"), F.element_at("roles", i).alias("role")))
    lines = F.when(F.length("edits") > 0, F.filter(lines, lambda e: e["edit"] != "D"))
    said = F.transform(lines, lambda e: F.concat(F.when(e["edit"] == "K", F.col("role")).otherwise(e["role"]), F.lit(":"), F.when(e["edit"] == "I", "").otherwise(F.col("text"))))
    rows = (repaired.select("conv_id", "pos", "turn", F.substring("role", 1, 1).alias("initial"), "fault", "edits", F.size(said).alias("n"), F.array_join(said, "\n").alias("said"))
            .repartition("conv_id").sortWithinPartitions("conv_id", "pos"))
    schema = ("conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, repaired_sha256 string")
    return rows.mapInPandas(_digests, schema)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    price = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
    now, done = None, []

    def finished():
        turns = 0 if now["low"] is None else int(now["high"] - now["low"]) + 1 - now["turns"]
        faults = now["faults"]
        return (now["id"], turns, faults["blank"], faults["duplicate"], faults["truncated"], now["illegal"], now["cost"], "".join(now["audit"]), now["sha"].hexdigest())

    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    for batch in batches:
        batch = batch.astype({"conv_id": "Int64", "turn": "Int64"})
        for conv, turn, initial, fault, edits, n, said in zip(*(batch[c].array for c in ("conv_id", "turn", "initial", "fault", "edits", "n", "said"))):
            conv, turn = (None if pd.isna(x) else int(x) for x in (conv, turn))
            if now is None or now["id"] != conv:
                if now:
                    done.append(finished())
                now = {"id": conv, "low": None, "high": None, "turns": 0, "faults": dict.fromkeys(("blank", "duplicate", "truncated"), 0),
                       "illegal": 0, "cost": 0, "audit": [], "sha": hashlib.sha256(), "said": False, "initial": None}
            if turn is not None and turn != now["high"]:
                now["low"] = turn if now["low"] is None else now["low"]
                now["high"], now["turns"] = turn, now["turns"] + 1
            now["illegal"] += now["initial"] is not None and now["initial"] + initial not in ("su", "ua", "au")
            now["initial"] = initial
            if fault is not None:
                now["faults"][fault] += 1
            now["cost"] += sum(price[e] for e in edits) + (CUT_OFF if fault == "truncated" and "D" not in edits else 0)
            now["audit"].append(edits)
            if n > 0:
                now["sha"].update((("\n" if now["said"] else "") + said).encode())
                now["said"] = True
        yield pd.DataFrame(done, columns=columns)
        done = []
    if now:
        yield pd.DataFrame([finished()], columns=columns)
