"""Repair of conversations whose roles don't alternate, and their chat format.

A conversation may open with a system turn; then user and assistant take turns. A
dynamic program over these legal turns finds the cheapest repair: a turn may keep
its role, get another, join the turn before it, or have empty turns put before it.

Long conversations are cut into stretches. What a stretch costs is a small table
from the state before it to the state after it, and such tables add up, so the
stretches of one conversation are costed and repaired on different executors and
still give the best repair of the whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabloom.llm.shared import free_name, read_table

ROLES = ("system", "user", "assistant")
START = "start"
STATES = (START, *ROLES)
#: Which turn may follow which.
LEGAL = {START: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
MERGE_COST, INSERT_COST, RELABEL_COST = 1, 2, 3
NEVER = 1 << 40

#: Turn numbers per stretch.
STRETCH = 4096

TURN_OPEN, TURN_CLOSE, MERGED_GAP = "<|im_start|>{}\n", "<|im_end|>\n", "\n\n"


def _inserted(state: str, role: str) -> tuple[str, ...] | None:
    """The fewest empty turns that make ``role`` legal after ``state``; None if none do."""
    paths = [(state, ())]
    seen = {state}
    for at, path in paths:  # grows while it is read: breadth first
        if role in LEGAL[at]:
            return path
        for following in LEGAL[at]:
            if following not in seen:
                seen.add(following)
                paths.append((following, (*path, following)))
    return None


def _moves(role: str | None) -> list[tuple[int, int, int, bool, tuple[str, ...]]]:
    """What can become of a turn: (state before, state after, cost, merged, inserted)."""
    found = []
    for s, state in enumerate(STATES):
        for t, new_role in enumerate(STATES[1:], 1):
            relabel = RELABEL_COST * (role != new_role)
            inserted = _inserted(state, new_role)
            if inserted is not None:
                found.append((s, t, relabel + INSERT_COST * len(inserted), False, inserted))
            if s == t:
                found.append((s, t, relabel + MERGE_COST, True, ()))
    return found


MOVES = {role: _moves(role) for role in (*ROLES, None)}


def _moves_of(role: str | None) -> list[tuple[int, int, int, bool, tuple[str, ...]]]:
    return MOVES.get(role, MOVES[None])


def _stretch_costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cost table and number of rows of each stretch; rows arrive sorted."""
    key, last, costs, n = None, None, [], 0
    found: list[tuple] = []

    def table() -> pa.RecordBatch:
        columns = [list(c) for c in zip(*found)] or [[], [], [], []]
        kinds = (conversation_kind, pa.int64(), pa.list_(pa.int64()), pa.int64())
        arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
        found.clear()
        return pa.RecordBatch.from_arrays(arrays, names=["conversation", "stretch", "costs", "turns"])

    for batch in batches:
        conversation_kind = batch.column(0).type
        for conversation, stretch, *turn in zip(*(c.to_pylist() for c in batch.columns)):
            if key != (conversation, stretch) or not n:
                if n:
                    found.append((*key, [c for row in costs for c in row], n))
                key, last, n = (conversation, stretch), None, 0
                costs = [[0 if s == t else NEVER for t in range(len(STATES))] for s in range(len(STATES))]
            n += 1
            if turn == last:
                continue
            last, moves = turn, _moves_of(turn[1])
            for s, row in enumerate(costs):
                after = [NEVER] * len(STATES)
                for a, b, cost, _, _ in moves:
                    after[b] = min(after[b], row[a] + cost)
                costs[s] = after
        yield table()
    if n:
        found.append((*key, [c for row in costs for c in row], n))
        yield table()


def _stretch_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The states before and after each stretch in the cheapest repair of its conversation."""
    size = len(STATES)
    for batch in batches:
        plans = []
        for stretches in batch.column(1).to_pylist():
            total, back = [0] + [NEVER] * (size - 1), []
            for part in stretches:
                costs = part["costs"]
                choices = [min((total[s] + costs[s * size + t], s) for s in range(size)) for t in range(size)]
                total = [cost for cost, _ in choices]
                back.append([s for _, s in choices])
            state, states = total.index(min(total)), []
            for before in reversed(back):
                states.append((before[state], state))
                state = before[state]
            first, plan = 0, []
            for i, (part, (before, after)) in enumerate(zip(stretches, reversed(states))):
                plan.append({"stretch": part["stretch"], "before": before, "after": after, "first": first, "last": i + 1 == len(stretches)})
                first += part["turns"]
            plans.append(plan)
        kind = pa.list_(pa.struct([("stretch", pa.int64()), ("before", pa.int64()), ("after", pa.int64()), ("first", pa.int64()), ("last", pa.bool_())]))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(plans, kind)], names=["conversation", "plan"])


def _repair(turns: list[tuple], plan: dict) -> list[tuple[int, str, str, list[str], str]]:
    """(position, role, action, inserted, rendered) of each turn of a stretch.

    A turn is (number, role, order, text); one equal to the turn before it is a copy.
    """
    totals, back = [NEVER] * len(STATES), []
    totals[plan["before"]] = 0
    for i, turn in enumerate(turns):
        if i and turn == turns[i - 1]:
            back.append(None)
            continue
        after: list[tuple] = [(NEVER,)] * len(STATES)
        for move in _moves_of(turn[1]):
            a, b, cost, _, _ = move
            if totals[a] + cost < after[b][0]:
                after[b] = (totals[a] + cost, move)
        totals = [x[0] for x in after]
        back.append([x[-1] for x in after])
    state, found = plan["after"], []
    for i in range(len(turns) - 1, -1, -1):
        _, role, _, text = turns[i]
        close = TURN_CLOSE if plan["last"] and i + 1 == len(turns) else ""
        position, new_role = plan["first"] + i, STATES[state]
        if back[i] is None:
            found.append((position, new_role, "repeated", [], close))
            continue
        before, _, _, merged, inserted = back[i][state]
        action = "merged" if merged else "kept" if role == new_role else "relabelled"
        if merged:
            opening = MERGED_GAP
        else:
            opening = TURN_CLOSE if before else ""
            opening += "".join(TURN_OPEN.format(r) + TURN_CLOSE for r in inserted) + TURN_OPEN.format(new_role)
        found.append((position, new_role, action, list(inserted), opening + (text or "") + close))
        state = before
    return found[::-1]


def repair_roles(
    turns: DataFrame,
    conversation_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Repair the roles of every conversation at the least cost, and render it.

    Returns all rows and columns of ``turns`` with ``position`` (from 0 in each
    conversation), ``repaired_role``, ``action`` (``kept``, ``relabelled``, ``merged`` into the
    turn before, or ``repeated``), ``inserted`` (roles of the empty turns put before it)
    and ``rendered``. The rendered parts of a conversation, joined by position, are its
    text in chat format.

    Turns without a number follow the numbered ones in a fixed order. A row that
    repeats the number, role and text of another adds nothing. A null or unknown role
    is relabelled; a null text is empty; rows without a conversation form one. A taken
    name gets an underscore more.
    """
    number, text = F.col(turn_column), F.coalesce(text_column, F.lit(""))
    order = F.xxhash64(text)
    unnumbered = F.lit(1 << 60) + F.pmod(order, F.lit(1024))
    keyed = turns.select(
        F.col(conversation_column).alias("conversation"),
        F.coalesce(F.floor(number / STRETCH).cast("long"), unnumbered).alias("stretch"),
        number.cast("long").alias("number"),
        F.col(role_column).alias("role"),
        order.alias("order"),
        F.struct("*").alias("row"),
        text.alias("text"),
    )
    by = ["conversation", "stretch"]
    within = ["number", "role", "order"]
    kind = turns.schema[conversation_column].dataType.simpleString()
    sorted_turns = keyed.select(*by, *within).repartition(*by).sortWithinPartitions(*by, *within)
    costs = sorted_turns.mapInArrow(_stretch_costs, f"conversation {kind}, stretch long, costs array<long>, turns long")
    whole = costs.groupBy("conversation").agg(F.sort_array(F.collect_list(F.struct("stretch", "costs", "turns"))).alias("parts"))
    state = "stretch: bigint, before: bigint, after: bigint, first: bigint, last: boolean"
    plans = whole.mapInArrow(_stretch_states, f"conversation {kind}, plan array<struct<{state}>>")
    plans = plans.select("conversation", F.explode("plan").alias("plan")).select("conversation", "plan.stretch", "plan")
    # The plan of a stretch travels as a row of its own, ahead of the stretch's turns.
    mixed = keyed.withColumn("is_turn", F.lit(True)).unionByName(plans.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
    mixed = mixed.repartition(*by).sortWithinPartitions(*by, "is_turn", *within)
    added = "position long, repaired_role string, action string, inserted array<string>, rendered string"
    row_field = keyed.schema["row"]
    schema = StructType([row_field, *StructType.fromDDL(added).fields])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, held, rows = None, [], []

        def finished() -> pa.RecordBatch:
            columns = zip(*_repair(held, plan))
            kinds = (pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string())
            arrays = [pa.array(c, kind) for c, kind in zip(columns, kinds)]
            return pa.RecordBatch.from_arrays([pa.concat_arrays(rows), *arrays], names=schema.names)

        for batch in batches:
            column = {name: batch.column(name) for name in batch.schema.names}
            values = {name: column[name].to_pylist() for name in ("is_turn", "plan", *within, "text")}
            starts = [i for i, is_turn in enumerate(values["is_turn"]) if not is_turn]
            for start, end in zip([0, *starts], [*starts, batch.num_rows]):
                if start < end and not values["is_turn"][start]:
                    if held:
                        yield finished()
                    plan, held, rows = values["plan"][start], [], []
                    start += 1
                if start < end:
                    held += zip(*(values[name][start:end] for name in (*within[:2], "order", "text")))
                    rows.append(column["row"].slice(start, end - start))
        if held:
            yield finished()

    result = mixed.mapInArrow(repaired, schema)
    new = [F.col(n).alias(free_name(turns, n)) for n in schema.names[1:]]
    return result.select("row.*", *new)


def repaired_conversations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repaired roles and chat format of every turn of the ``conversations`` table."""
    return repair_roles(read_table(spark, base_dir, "conversations"))
