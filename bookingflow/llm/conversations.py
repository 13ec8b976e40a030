"""Repair of chat conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs of a user and
an assistant turn. The repair is the cheapest sequence of edits that gives such a
conversation. Turns stream through a task in order, conversation by conversation:

1. Turns are dealt by conversation and sorted. A first pass, from the last turn to the
   first, carries the cheapest repair of all later turns for each place in the role
   pattern. It leaves one small number with every turn: what to do with it, wherever the
   pattern stands.
2. Sorted the other way, a second pass follows these numbers from the first turn on.

Only that carried state is held in memory. Turns and numbers wait in Spark's sorter, which
spills, so a conversation of any length passes.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "keep", "rerole", "delete", "insert"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3  # for a cut-off turn that stays

# Places in the role pattern: nothing yet, after the system turn, after a user turn and
# after an assistant turn. A conversation may end at the first and the last.
PLACES = range(4)
NEXT_ROLE = (2, 2, 3, 2)  # the place after the user or assistant turn that may follow
KEPT_ROLE = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
ROLES = {2: "user", 3: "assistant"}
INSERTS_AT_END = (0, 2, 1, 0)
MOST_INSERTS = 2  # before one turn: more would only repeat a pair

# For each place, the least cost of all later turns and the rank of their edits' initials.
END = tuple((COSTS[INSERT] * n, n) for n in INSERTS_AT_END)


@lru_cache(maxsize=None)
def _decide(later: tuple, initial: str, fault: str | None) -> tuple[int, tuple]:
    """What to do with a turn at each place, as one number of 4 bits a place, and the costs
    and ranks from this turn on. 0 deletes; other numbers keep (odd) or rerole (even) the
    turn after as many inserts as half of them, less one half or one."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    chosen = []
    for place in PLACES:
        options = [(COSTS[DELETE] + later[place][0], ("D", later[place][1]), 0)]
        at = place
        for inserts in range(MOST_INSERTS + 1 if fault in (None, "truncated") else 0):
            before, cost = "I" * inserts, COSTS[INSERT] * inserts + extra
            kept, next_ = KEPT_ROLE.get((at, initial)), NEXT_ROLE[at]
            if kept is not None:
                options.append((cost + later[kept][0], (before + "K", later[kept][1]), 2 * inserts + 1))
            options.append((cost + COSTS[REROLE] + later[next_][0], (before + "R", later[next_][1]), 2 * inserts + 2))
            at = next_
        chosen.append(min(options))
    least = min(cost for cost, _, _ in chosen)
    order = sorted({edits for _, edits, _ in chosen})
    return sum(what << 4 * place for place, (_, _, what) in enumerate(chosen)), tuple((cost - least, order.index(edits)) for cost, edits, _ in chosen)


def _plan(batches):
    """From each conversation's last turn to its first: adds ``from_end``, the turn's number
    from the end, and ``plan``, the number that :func:`_decide` gives."""
    import pyarrow as pa

    current, later, n = object(), END, 0
    for batch in batches:
        numbers, plans = [], []
        for id_, initial, fault in zip(*(batch.column(c).to_pylist() for c in ("id", "initial", "fault"))):
            if id_ != current:
                current, later, n = id_, END, 0
            n += 1
            plan, later = _decide(later, initial, fault)
            numbers.append(n)
            plans.append(plan)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(numbers, pa.int64()), pa.array(plans, pa.int32())], [*batch.schema.names, "from_end", "plan"])


def _follow(batches):
    """From each conversation's first turn to its last: every turn with its edit and its
    role after it (none if deleted), and the inserted turns, which have a text alone."""
    import pyarrow as pa

    current, place = None, 0

    def rows(taken, ids, edits, roles, batch):
        # Inserted turns are taken from no row, which leaves their other columns null.
        taken = pa.array(taken, pa.int64())
        delivered = [batch.column(c).take(taken) for c in ("turn", "role", "text", "fault")]
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, batch.column("id").type), *delivered, pa.array(edits, pa.string()), pa.array(roles, pa.string())],
            ["id", "turn", "role", "text", "fault", "edit", "new_role"],
        )

    for batch in batches:
        taken, ids, edits, roles = [], [], [], []

        def add(row, id_, edit, role):
            taken.append(row)
            ids.append(id_)
            edits.append(edit)
            roles.append(role)

        columns = (batch.column(c).to_pylist() for c in ("id", "initial", "role", "plan", "from_end"))
        for row, (id_, initial, role, plan, from_end) in enumerate(zip(*columns)):
            if id_ != current:
                current, place = id_, 0
            what = plan >> 4 * place & 15
            for _ in range((what - 1) // 2 if what else 0):
                place = NEXT_ROLE[place]
                add(None, id_, INSERT, ROLES[place])
            if not what:
                add(row, id_, DELETE, None)
            elif what % 2:
                place = KEPT_ROLE[place, initial]
                add(row, id_, KEEP, role)
            else:
                place = NEXT_ROLE[place]
                add(row, id_, REROLE, ROLES[place])
            if from_end == 1:
                for _ in range(INSERTS_AT_END[place]):
                    place = NEXT_ROLE[place]
                    add(None, id_, INSERT, ROLES[place])
        yield rows(taken, ids, edits, roles, batch)


def repaired_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Every turn with what its repair does to it, and the turns that the repair inserts, in
    the order of each conversation: ``id``, ``turn``, ``role``, ``text``, ``fault``,
    ``edit`` and ``new_role`` (null for deleted turns). The repaired conversation is the
    turns whose ``edit`` isn't ``delete``, with ``new_role``; inserted ones have no text.

    A fault is ``blank`` (only white space), else ``duplicate`` (role and text came earlier
    in the conversation), else ``truncated`` (no full stop, exclamation or question mark at
    the end). Blank and duplicate turns are deleted. Of equally cheap repairs the one with
    the least initials in the order D, I, K, R is taken.

    Null roles and texts count as empty, null turn numbers come first, and turns with equal
    numbers are ordered by role and text. A null id is a conversation of its own.
    """
    spaces = F.lit("".join(map(chr, (0x20, *range(0x09, 0x0E)))))
    own = turns.select(
        F.col(id_column).alias("id"),
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
    )
    # One exchange: the window and both sorts work on the partitions that it deals.
    dealt = own.repartition("id")
    copy = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy(F.col("turn").asc_nulls_first()))
    last = F.right(F.rtrim(F.col("text"), spaces), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    judged = dealt.select("*", copy.alias("copy")).select("id", "turn", "role", "text", "copy", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    types = {f.name: f.dataType.simpleString() for f in judged.schema}
    backwards = judged.sortWithinPartitions("id", F.col("turn").desc_nulls_last(), F.col("role").desc(), F.col("text").desc(), F.col("copy").desc())
    planned = backwards.mapInArrow(_plan, ", ".join(f"{c} {t}" for c, t in types.items()) + ", from_end long, plan int")
    forwards = planned.sortWithinPartitions("id", F.col("from_end").desc())
    return forwards.mapInArrow(_follow, f"id {types['id']}, turn {types['turn']}, role string, text string, fault string, edit string, new_role string")


def _audit(batches):
    """One row for each conversation from its turns in order."""
    import hashlib

    import pyarrow as pa

    counted = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    names = ["id", *counted, "audit", "repaired_sha256"]
    current, own, types = None, None, None

    def done():
        first, last, different = own["turns"]
        gaps = last - first + 1 - different if different else 0
        return (current, gaps, *(own[c] for c in counted[1:]), "".join(own["edits"]), own["hash"].hexdigest())

    def rows(found):
        return pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*found), types)], names)

    for batch in batches:
        found, types = [], [batch.column(0).type, *[pa.int64()] * len(counted), pa.string(), pa.string()]
        texts = batch.column("text").cast(pa.binary())
        for row, (id_, turn, role, fault, edit, new_role) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "role", "fault", "edit", "new_role")))):
            if own is None or id_ != current:
                if own is not None:
                    found.append(done())
                current = id_
                own = dict.fromkeys(counted, 0) | {"turns": (0, 0, 0), "edits": [], "hash": hashlib.sha256(), "before": None, "empty": True}
            own["edits"].append(edit[0].upper())
            own["cost"] += COSTS[edit]
            if edit != INSERT:
                if turn is not None:
                    first, last, different = own["turns"]
                    own["turns"] = (first if different else turn, turn, different + (not different or turn != last))
                if fault:
                    own[fault] += 1
                    own["cost"] += TRUNCATED_COST * (fault == "truncated" and edit != DELETE)
                own["illegal"] += own["before"] is not None and own["before"] + role[:1] not in ("su", "ua", "au")
                own["before"] = role[:1]
            if edit != DELETE:
                own["hash"].update(("" if own["empty"] else "\n").encode() + f"{new_role}:".encode())
                own["hash"].update(texts[row].as_py() or b"")
                own["empty"] = False
        if found:
            yield rows(found)
    if own is not None:
        yield rows([done()])


def audit_repairs(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row for each conversation: ``id``; ``gaps``, missing numbers between its first
    and last turn; turns that are ``blank``, ``duplicate`` or ``truncated``; ``illegal``,
    neighbours whose roles can't follow each other; ``cost`` of the repair; ``audit``, the
    initials of its edits in order; and the SHA-256 of the repaired conversation, written
    as lines of ``role:text``.

    ``conversations`` may name conversations, in its ``id_column``, that have to appear even
    if no turn of them is left: with zeros and an empty text. :func:`repaired_turns` says
    what becomes of nulls, ties and repeated turns.
    """
    repaired = repaired_turns(turns, id_column, turn_column, role_column, text_column)
    id_type = repaired.schema["id"].dataType.simpleString()
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = repaired.mapInArrow(_audit, f"id {id_type}, " + ", ".join(f"{c} long" for c in numbers) + ", audit string, repaired_sha256 string")
    if conversations is None:
        return found
    named = conversations.select(F.col(id_column).alias("_named")).distinct()
    joined = named.join(found, named["_named"].eqNullSafe(found["id"]), "left")
    filled = [F.coalesce(c, F.lit(0)).alias(c) for c in numbers]
    return joined.select(F.col("_named").alias("id"), *filled, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
