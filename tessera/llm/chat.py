"""Repairs the roles of conversations at the least cost and renders them for training.

A legal conversation starts with an optional system turn and then alternates between user and
assistant, ending with the assistant. Real logs break this in many ways. For every turn the repair
chooses to keep or change its role, to merge it into the turn before, or to insert an empty turn
ahead of it, so that the sum of the costs is minimal: a shortest path through the automaton of
legal turns.

Costs of consecutive stretches combine like matrices, so a conversation of any length is worked on
in segments of bounded size: each gives its cost from every state to every state, the states at
the joints follow from these small tables, and then each segment is repaired by itself.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.catalog import table
from tessera.llm.common import if_small
from tessera.session import stage

START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = ["", "system", "user", "assistant"]
NEVER = 1 << 40

MERGE_COST = 2
INSERT_COST = 5
#: Cost of reading a role as another; a missing or unknown role may become any.
RELABEL_COST = {("user", "assistant"): 3, ("assistant", "user"): 3, ("system", "user"): 4, ("system", "assistant"): 6,
                ("user", "system"): 8, ("assistant", "system"): 9}
UNKNOWN_COST = 1

#: Empty turns that must be inserted between the turn before and the next one; absent: not legal.
BETWEEN = {(START, SYSTEM): [], (START, USER): [], (START, ASSISTANT): [USER], (SYSTEM, USER): [],
           (SYSTEM, ASSISTANT): [USER], (USER, ASSISTANT): [], (ASSISTANT, USER): []}
ENDING = {START: [], SYSTEM: [USER, ASSISTANT], USER: [ASSISTANT], ASSISTANT: []}

#: Turns that one task repairs at a time.
SEGMENT_TURNS = 5_000


def step_costs(role: str | None) -> np.ndarray:
    """Cost of taking a turn with ``role`` from each state (row) to each state (column)."""
    out = np.full((4, 4), NEVER, dtype=np.int64)
    for after in (SYSTEM, USER, ASSISTANT):
        name = ROLES[after]
        relabel = 0 if role == name else RELABEL_COST.get((role, name), UNKNOWN_COST)
        out[after, after] = relabel + MERGE_COST
        for before in range(4):
            if (before, after) in BETWEEN:
                out[before, after] = relabel + INSERT_COST * len(BETWEEN[before, after])
    return out


def steps_of(roles: list[str | None]) -> list[np.ndarray]:
    made = {role: step_costs(role) for role in set(roles)}
    return [made[role] for role in roles]


def stretch_costs(roles: list[str | None]) -> np.ndarray:
    """Least cost of a stretch of turns from each state to each state."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for step in steps_of(roles):
        total = np.minimum((total[:, :, None] + step).min(1), NEVER)
    return total


def best_path(steps: list[np.ndarray], entry: int, last: int) -> list[int]:
    """States after each step on the cheapest way from ``entry`` to ``last``.

    Of equally cheap ways, the one whose states come first in the order of ROLES, from the end on.
    """
    cost, came = np.where(np.arange(4) == entry, 0, NEVER), []
    for step in steps:
        ways = cost[:, None] + step
        came.append(ways.argmin(0))
        cost = np.minimum(ways.min(0), NEVER)
    path = [last]
    for back in reversed(came[1:]):
        path.append(int(back[path[-1]]))
    return path[::-1] if steps else []


def final_state(cost: np.ndarray) -> int:
    return int(np.argmin([c + INSERT_COST * len(ENDING[s]) if s else NEVER for s, c in enumerate(cost)]))


def opened(role: int) -> str:
    return f"<|im_start|>{ROLES[role]}\n"


CLOSED = "<|im_end|>\n"


def render(text: str | None, before: int, now: int, ends: bool) -> tuple[str, str]:
    """(action, fragment) of a turn; the fragments of a conversation, joined, are its prompt.

    Markers inside a text are broken up with a blank, so that they cannot end its turn.
    """
    body = (text or "").replace("<|im_", "<| im_")
    if before == now:
        action, out = "merge", "\n\n" + body
    else:
        added = BETWEEN[before, now]
        action = "insert" if added else "keep"
        out = (CLOSED if before else "") + "".join(opened(r) + CLOSED for r in added) + opened(now) + body
    if ends:
        out += CLOSED + "".join(opened(r) + CLOSED for r in ENDING[now])
    return action, out


TURNS = "segment long, at int, conv string, conv_id long, turn long, role string, text string"
COSTS = "conv string, segment long, costs array<long>"
JOINTS = "conv string, segment long, entry int, leave int, ends boolean"
OUT = "conv_id long, turn long, at long, role string, new_role string, action string, rendered string"


def segments(turns: DataFrame) -> DataFrame:
    """All turns in order, stored, in numbered segments of at most ``SEGMENT_TURNS``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        base, n = TaskContext.get().partitionId() << 32, 0
        for rows in batches:
            at = n + np.arange(len(rows))
            n += len(rows)
            yield rows.assign(segment=base + at // SEGMENT_TURNS, at=at % SEGMENT_TURNS)

    named = turns.select(
        F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("none")).alias("conv"),
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.lower(F.trim("role")).alias("role"), "text")
    # the hash and row number order turns with the same number and let a range border fall between them
    order = ["conv", F.col("turn").asc_nulls_last(), F.xxhash64("role", "text"), F.monotonically_increasing_id()]
    return stage(named.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(run, TURNS))


def joints(costs: DataFrame) -> DataFrame:
    """The states in which the cheapest repair of each conversation enters and leaves its segments."""
    def solve(part: pd.DataFrame) -> pd.DataFrame:
        steps = [np.array(c, dtype=np.int64).reshape(4, 4) for c in part["costs"]]
        cost = np.where(np.arange(4) == START, 0, NEVER)
        for step in steps:
            cost = np.minimum((cost[:, None] + step).min(0), NEVER)
        path = best_path(steps, START, final_state(cost))
        last = np.arange(len(part)) == len(part) - 1
        return pd.DataFrame({"conv": part["conv"], "segment": part["segment"], "entry": [START, *path[:-1]],
                             "leave": path, "ends": last})

    def solve_all(part: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([solve(own) for _, own in part.sort_values("segment").groupby("conv")])

    # Many short conversations share a group; each has one row per segment that it touches. The rows are
    # few bytes but much work, so they are dealt out by number: Spark would join small partitions.
    tasks = int(costs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = costs.withColumn("dealt", F.pmod(F.xxhash64("conv"), F.lit(8 * tasks))).repartition(tasks, "dealt")
    return dealt.groupBy("dealt").applyInPandas(lambda part: solve_all(part.drop(columns="dealt")), JOINTS)


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations given as rows of conv_id, turn, role and text.

    Returns one row per turn of the input: conv_id, turn, at (its place in the order of the whole
    table), role as read, new_role, action (keep, merge or insert) and the rendered fragment.
    Roles are compared without case and outer blanks; NULL and unknown ones take whichever role is
    cheapest. A NULL text is an empty turn. Turns with equal or NULL numbers, the latter last, are
    ordered by their content. Turns with a NULL conv_id form one conversation. An empty table gives
    an empty result; columns beyond the four are ignored.
    """
    rows = segments(turns)

    def cost(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("at")
        out = [(conv, part["segment"].iloc[0], stretch_costs([r for _, r in own]).ravel())
               for conv, own in groupby(zip(part["conv"], part["role"]), key=lambda x: x[0])]
        return pd.DataFrame(out, columns=["conv", "segment", "costs"])

    costs = stage(rows.select("segment", "at", "conv", "role").groupBy("segment").applyInPandas(cost, COSTS))
    known = stage(joints(costs))

    def repair(part: pd.DataFrame) -> pd.DataFrame:
        part, out = part.sort_values("at"), []
        for _, own in part.groupby("conv", sort=False):
            entry, leave, ends = own[["entry", "leave", "ends"]].iloc[0]
            path = best_path(steps_of(own["role"].tolist()), int(entry), int(leave))
            for k, (text, now) in enumerate(zip(own["text"], path)):
                action, shown = render(text, path[k - 1] if k else int(entry), now, bool(ends) and k == len(path) - 1)
                out.append((ROLES[now], action, shown))
        done = pd.DataFrame(out, columns=["new_role", "action", "rendered"], index=part.index)
        place = part["segment"] * 65_536 + part["at"]
        return pd.concat([part[["conv_id", "turn", "role"]].astype({"conv_id": "Int64", "turn": "Int64"}), done], axis=1).assign(at=place)

    return rows.join(if_small(known), ["conv", "segment"]).groupBy("segment").applyInPandas(repair, OUT)


def run_chat_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """All conversations with repaired roles, rendered turn by turn."""
    return format_chats(table(spark, data_dir, "conversations"))
