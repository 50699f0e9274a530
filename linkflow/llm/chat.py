"""Repair the order of roles in chats at the least cost, and render them.

A legal chat may open with a system turn and then alternates between user and
assistant, ending with the assistant.  Turns that break this are mended by
merging a turn into the one before it, giving it another role, or inserting an
empty turn.  Dynamic programming over the automaton of legal turns finds the
cheapest repair of the whole chat.

The cost of a stretch of turns is a small matrix, from the role before it to the
role after it, and matrices of neighbouring stretches multiply.  So a chat may
reach over any number of partitions: each reports the matrices at its two ends,
the roles at the borders follow from those, and every partition then repairs
its own turns.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.llm.corpus import durable, read_corpus, text_of

START, ROLES = "start", ("system", "user", "assistant")
STATES = (START, *ROLES)
#: Which turn may follow which.
FOLLOWS = {START: ("system", "user"), "system": ("user",), "user": ("assistant",),
           "assistant": ("user",)}
MERGE, RELABEL, INSERT = 1, 2, 3
NEVER = float("inf")

OPENING, CLOSING = "<|im_start|>{role}\n", "<|im_end|>\n"
#: Joins the texts of merged turns.
JOINT = "\n\n"


def _bridge(state: str, role: str) -> tuple[str, ...] | None:
    """The fewest turns to insert so that ``role`` may follow ``state``."""
    paths, seen = [(state, ())], set()
    for last, inserted in paths:
        if role in FOLLOWS[last]:
            return inserted
        if last not in seen:
            seen.add(last)
            paths += [(r, (*inserted, r)) for r in FOLLOWS[last]]
    return None


def _moves(role: str | None) -> dict[tuple[str, str], tuple[float, bool, tuple[str, ...]]]:
    """For a turn of ``role``: cost, merge or not, and insertions of each change of state."""
    moves = {}
    for state in STATES:
        for new in ROLES:
            other = RELABEL * (new != role)
            inserted = _bridge(state, new)
            options = [(INSERT * len(inserted) + other, False, inserted)] if inserted is not None else []
            if state == new:
                options.append((MERGE + other, True, ()))
            if options:
                moves[state, new] = min(options)
    return moves


MOVES = {role: _moves(role) for role in (*ROLES, None)}
#: Turns to insert at the end of a chat so that it ends with the assistant.
ENDINGS = {state: () if state in (START, "assistant") else (*_bridge(state, "assistant"), "assistant")
           for state in STATES}


def _advance(costs: dict[str, float], role: str | None) -> tuple[dict[str, float], dict[str, str]]:
    """Least cost of every state after one more turn, and the state it came from."""
    best, back = dict.fromkeys(STATES, NEVER), {}
    for (state, new), (cost, _, _) in MOVES[role].items():
        if costs[state] + cost < best[new]:
            best[new], back[new] = costs[state] + cost, state
    return best, back


def _matrix(roles: list[str | None]) -> dict[str, dict[str, float]]:
    """Cost of a stretch of turns from every state to every state."""
    out = {}
    for state in STATES:
        costs = {s: 0.0 if s == state else NEVER for s in STATES}
        for role in roles:
            costs, _ = _advance(costs, role)
        out[state] = costs
    return out


def _ending(costs: dict[str, float]) -> str:
    return min(STATES, key=lambda s: costs[s] + INSERT * len(ENDINGS[s]))


def repair(roles: list[str | None], state: str = START,
           final: str | None = None) -> list[tuple[str, bool, tuple[str, ...]]]:
    """Role, merge or not, and insertions before it, of each turn of the cheapest repair.

    ``state`` is the role before the first turn.  ``final`` is the role that the
    last turn must have; without it the chat ends there.
    """
    costs, backs = {s: 0.0 if s == state else NEVER for s in STATES}, []
    for role in roles:
        costs, back = _advance(costs, role)
        backs.append(back)
    path = [final or _ending(costs)]
    for back in reversed(backs):
        path.append(back[path[-1]])
    path.reverse()
    return [(new, *MOVES[role][old, new][1:]) for role, old, new in zip(roles, path, path[1:])]


def _borders(ends: list[dict]) -> dict[int, tuple[str, str | None]]:
    """Per partition the state before its first turn, and after its last if its chat goes on."""
    before, after = {}, {}
    run: list[dict] = []

    def settle() -> None:
        # The stretches of one chat, in order: forward costs, then the states between them.
        costs, steps = {s: 0.0 if s == START else NEVER for s in STATES}, []
        for end in run:
            matrix = end["last" if end is run[0] else "first"]
            step = {new: min(STATES, key=lambda s: costs[s] + matrix[s][new]) for new in STATES}
            costs = {new: costs[step[new]] + matrix[step[new]][new] for new in STATES}
            steps.append(step)
        state = _ending(costs)
        for end, step in zip(reversed(run[1:]), reversed(steps[1:])):
            state = step[state]
            before[end["part"]] = state
        for end, following in zip(run, run[1:]):
            after[end["part"]] = before[following["part"]]

    for end in ends:
        if run and run[-1]["last_chat"] != end["first_chat"]:
            settle()
            run = []
        if run and not end["single"]:
            run.append(end)
            settle()
            run = []
        run.append(end)
    settle()
    return {end["part"]: (before.get(end["part"], START), after.get(end["part"])) for end in ends}


def _clean(text: str) -> str:
    """A text that cannot open or close a turn."""
    return text.replace("<|", "< |")


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render ``turns (conv_id, turn, role, text)``.

    Returns one row per turn: ``conv_id``, ``turn``, ``place``, ``role`` after
    the repair, ``action`` (keep, relabel, merge, or both), ``inserted`` (the
    empty turns put in before it, and at the end of a chat after it) and
    ``rendered``.  A chat's fragments, joined in the order of ``place``, are the
    rendered chat; a chat of any length is never gathered in one row.

    Turns go by number, equal numbers by role and text; a turn that is stored
    twice counts once.  An unknown or null role must be relabelled; a null text
    is empty; turns with a null ``conv_id`` form one chat, and turns without
    number come first.  An empty table gives no rows; other columns are ignored.
    """
    role = F.lower(F.trim("role"))
    order = ("conv_id", "turn", "role", "text_hash")
    rows = durable(
        turns.select("conv_id", "turn", "role", "text").distinct().select(
            F.col("conv_id").cast("long"), F.col("turn").cast("long"),
            F.when(role.isin(*ROLES), role).alias("role"), text_of().alias("text"))
        .withColumn("text_hash", F.xxhash64("text"))
        .repartitionByRange(*order).sortWithinPartitions(*order).drop("text_hash")
        .withColumn("part", F.spark_partition_id())
        .withColumn("place", F.monotonically_increasing_id())
    )

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, chats = None, []
        for batch in batches:
            for row in batch.to_pylist():
                part = row["part"]
                if not chats or chats[-1][0] != row["conv_id"]:
                    chats = [*chats[:1], (row["conv_id"], [])]
                chats[-1][1].append(row["role"])
        if chats:
            yield pa.RecordBatch.from_pylist([{
                "part": part, "single": len(chats) == 1,
                "first_chat": chats[0][0], "last_chat": chats[-1][0],
                **{f"{name}_{a}_{b}": cost for name, (_, roles) in (("first", chats[0]), ("last", chats[-1]))
                   for a, costs in _matrix(roles).items() for b, cost in costs.items()},
            }], schema=summary)

    cells = [f"{name}_{a}_{b}" for name in ("first", "last") for a in STATES for b in STATES]
    summary = pa.schema([("part", pa.int32()), ("single", pa.bool_()), ("first_chat", pa.int64()),
                         ("last_chat", pa.int64()), *((c, pa.float64()) for c in cells)])
    # One row per partition.
    found = rows.select("part", "conv_id", "role").mapInArrow(
        summarise, "part int, single boolean, first_chat long, last_chat long, "
        + ", ".join(f"{c} double" for c in cells)).orderBy("part").collect()
    ends = [r.asDict() | {name: {a: {b: r[f"{name}_{a}_{b}"] for b in STATES} for a in STATES}
                          for name in ("first", "last")} for r in found]
    borders = _borders(ends) if ends else {}

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = (row for batch in batches for row in batch.to_pylist())
        first, out = True, []
        following = None
        chats = groupby(stream, key=lambda row: row["conv_id"])
        current = next(chats, None)
        current = current and list(current[1])
        while current:
            following = next(chats, None)
            following = following and list(following[1])
            before, after = borders[current[0]["part"]]
            state, final = before if first else START, None if following else after
            opened = state != START
            for k, (row, (new, merged, inserted)) in enumerate(
                    zip(current, repair([r["role"] for r in current], state, final))):
                text = _clean(row["text"])
                pieces = [JOINT, text] if merged else [
                    *([CLOSING] if opened else []),
                    *(OPENING.format(role=r) + CLOSING for r in inserted),
                    OPENING.format(role=new), text]
                opened = True
                actions = ["relabel"] * (new != row["role"]) + ["merge"] * merged
                if k == len(current) - 1 and final is None:
                    ending = ENDINGS[new]
                    pieces += [CLOSING, *(OPENING.format(role=r) + CLOSING for r in ending)]
                    inserted = (*inserted, *ending)
                out.append({"conv_id": row["conv_id"], "turn": row["turn"], "place": row["place"],
                            "role": new, "action": " and ".join(actions) or "keep",
                            "inserted": list(inserted), "rendered": "".join(pieces)})
            if len(out) >= 1000 or not following:
                yield pa.RecordBatch.from_pylist(out, schema=result)
                out = []
            current, first = following, False

    result = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("place", pa.int64()),
                        ("role", pa.string()), ("action", pa.string()),
                        ("inserted", pa.list_(pa.string())), ("rendered", pa.string())])
    return rows.mapInArrow(render, "conv_id long, turn long, place long, role string, action string, "
                                   "inserted array<string>, rendered string")


def conversation_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored ``conversations``, repaired and rendered."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))
