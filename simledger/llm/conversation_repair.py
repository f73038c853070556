"""Repair of conversations whose rows were lost, repeated, cut off or given to the wrong speaker.

A sound conversation is empty, or an optional system row and then user and assistant in turn.  Four
states say where a conversation stands, so the cheapest repair from one row to another is a table of
four by four costs.  Repairs are found by divide and conquer: costs from the start and costs to the
end meet in the middle, the best state to cross there splits the task in two, and no more than four
costs are kept on the way.

Long conversations are cut into pieces.  Each piece is worked off as a whole by its table of costs,
and then in itself, once its first and last state are known.  No task holds all rows of a conversation.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from simledger import session
from simledger.llm.common import WORD, stored, text_udf

ROWS_PER_PIECE = 1 << 14

KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 2, 3, 2, 1
NEVER = 1 << 60
# Where a conversation stands: at its start, or after a system, user or assistant row.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
NEXT_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
SOUND_PAIRS = {"su", "ua", "au"}
# Edits are told by letters: an inserted row by u or a, a row given a new role by U or A, else K or D.
LETTER = str.maketrans("uaUA", "IIRR")
ROLES = {"u": "user", "a": "assistant"}

Table = tuple[tuple[tuple[int, int], ...], ...]  # by state before and after: cost, and rank among equal starts


def edits_of_row(code: str) -> list[list[tuple[int, str, str]]]:
    """By state before and after a row: the least cost, its letters for the audit, and its edits.

    The code is the row's role (s, u, a or o for any other), upper case if its text is cut off, or - if
    it has to go.  A full stop stands for the end, where only insertions are left.
    """
    out = [[(NEVER, "", "")] * 4 for _ in STATES]

    def offer(before: int, after: int, cost: int, edits: str) -> None:
        out[before][after] = min(out[before][after], (cost, edits.translate(LETTER), edits))

    for before in STATES:
        state, cost, inserted = before, 0, ""
        for _ in range(3):
            role = NEXT_ROLE[state]
            if code == ".":
                if state in (START, ASSISTANT):
                    offer(before, START, cost, inserted)
            else:
                offer(before, state, cost + DELETE, inserted + "D")
                if code != "-":
                    kept = cost + CUT_OFF * code.isupper()
                    offer(before, FOLLOWS[role][state], kept + REROLE, inserted + role.upper())
                    after = FOLLOWS.get(code.lower(), {}).get(state)
                    if after is not None:
                        offer(before, after, kept + KEEP, inserted + "K")
            state, cost, inserted = FOLLOWS[role][state], cost + INSERT, inserted + role
    return out


ROW_EDITS = {code: edits_of_row(code) for code in "suaoSUAO-."}
ROW_TABLES: dict[str, Table] = {
    code: tuple(tuple((cost, sorted(x[1] for x in row).index(word)) for cost, word, _ in row) for row in rows)
    for code, rows in ROW_EDITS.items()}


def costs_from(steps: Sequence[Table], first: int, last: int, start: int) -> tuple[list[int], list[int]]:
    """Least costs to reach each state over steps first..last-1, and how their audits rank.

    No audit begins with another's whole, as each ends with its last row's edit, so ranks stay right
    whatever follows.
    """
    costs, ranks = [NEVER] * 4, [0] * 4
    costs[start] = 0
    for step in steps[first:last]:
        best = [min((costs[s] + step[s][t][0], ranks[s], step[s][t][1]) for s in STATES) for t in STATES]
        costs = [min(b[0], NEVER) for b in best]
        order = sorted(b[1:] for b in best)
        ranks = [order.index(b[1:]) for b in best]
    return costs, ranks


def costs_to(steps: Sequence[Table], first: int, last: int, end: int) -> list[int]:
    """Least costs from each state to `end` over steps first..last-1."""
    costs = [NEVER] * 4
    costs[end] = 0
    for i in range(last - 1, first - 1, -1):
        costs = [min(NEVER, *(steps[i][s][t][0] + costs[t] for t in STATES)) for s in STATES]
    return costs


def states_after(steps: Sequence[Table], start: int, end: int) -> list[int]:
    """The state after each step on the cheapest way from `start` to `end`; of equal ones, the least audit's."""
    after = [end] * len(steps)

    def between(first: int, last: int, start: int, end: int) -> None:
        if last - first < 2:
            return
        middle = (first + last) // 2
        costs, ranks = costs_from(steps, first, middle, start)
        rest = costs_to(steps, middle, last, end)
        crossing = min(STATES, key=lambda s: (costs[s] + rest[s], ranks[s]))
        after[middle - 1] = crossing
        between(first, middle, start, crossing)
        between(middle, last, crossing, end)

    between(0, len(steps), start, end)
    return after


@functools.lru_cache(maxsize=10_000)
def table_of_piece(codes: str) -> Table:
    """The table of costs of consecutive rows."""
    steps = [ROW_TABLES[c] for c in codes]
    return tuple(tuple(zip(*costs_from(steps, 0, len(steps), s), strict=True)) for s in STATES)


@functools.lru_cache(maxsize=10_000)
def edits_of_piece(codes: str, start: int, end: int) -> list[str]:
    """The edits of each row of a piece that is entered and left in the given states."""
    before, edits = start, []
    for code, after in zip(codes, states_after([ROW_TABLES[c] for c in codes], start, end), strict=True):
        edits.append(ROW_EDITS[code][before][after][2])
        before = after
    return edits


def piece_tables(codes: pd.Series) -> pd.Series:
    """Costs and ranks by state before and after a piece, in rows of eight."""
    return pd.Series([[[x for pair in row for x in pair] for row in table_of_piece(c)] for c in codes], dtype=object)


def piece_states(tables: pd.Series) -> pd.DataFrame:
    """The repair's cost, and the state before each piece and after the last, given a conversation's pieces in order."""
    out = []
    for pieces in tables:
        steps = [tuple(tuple((int(row[i]), int(row[i + 1])) for i in range(0, 8, 2)) for row in piece) for piece in pieces]
        steps.append(ROW_TABLES["."])
        states = [START, *states_after(steps, START, START)]
        out.append((sum(step[a][b][0] for step, a, b in zip(steps, states, states[1:], strict=False)), states[:-1]))
    return pd.DataFrame(out, columns=["cost", "states"])


def piece_edits(codes: pd.Series, start: pd.Series, end: pd.Series, is_last: pd.Series) -> pd.Series:
    """The edits of each row of a piece; what the end of the conversation needs follows its last row's."""
    out = []
    for c, a, b, closes in zip(codes, start, end, is_last, strict=True):
        edits = list(edits_of_piece(c, a, b))
        if closes:
            edits[-1] += ROW_EDITS["."][b][START][2]
        out.append(edits)
    return pd.Series(out, dtype=object)


def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's lines, which come in order; holds one hash and no conversation."""
    current, state = None, hashlib.sha256()
    for batch in batches:
        done = []
        for talk, line in zip(batch["talk"], batch["line"], strict=True):
            if talk != current:
                if current is not None:
                    done.append((current, state.hexdigest()))
                current, state = talk, hashlib.sha256()
            else:
                state.update(b"\n")
            state.update(line.encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(done, columns=["talk", "sha256"])
    if current is not None:
        yield pd.DataFrame([(current, state.hexdigest())], columns=["talk", "sha256"])


def with_keys(conversations: DataFrame) -> DataFrame:
    """conv_id, turn, role and text with nulls as one space, a key that is never null, and a digest of role and text."""
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    talk = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    return conversations.select("conv_id", talk.alias("talk"), "turn", role.alias("role"), text.alias("text")).withColumn(
        "content", F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text")))


def repair(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reports on conversations, and their repaired rows.

    `conversations` has conv_id, turn (a whole number), role and text; other columns are ignored.  Rows
    stand by turn, nulls first, and rows of one turn by role and content.  A row's first fault counts:
    blank (no character but white space), duplicate (role and text seen earlier), truncated (its last
    character but white space is not one of .!?).  Keeping a row costs 0, giving it the role user or
    assistant 2, deleting it 3, inserting an empty row 2, and a truncated row that stays 1 more.  Blank
    rows and duplicates have to go.  Of the cheapest repairs, the one whose audit sorts first is taken.

    The reports have conv_id, gaps (turns missing between the first and the last), blank, duplicate,
    truncated, illegal (neighbouring roles that cannot follow each other), cost, audit (the edits'
    initials) and repaired_sha256 (of the repaired rows as `role:text` lines).  The repaired rows have
    conv_id, row and step (their order), edit, role and text.

    Null roles and texts count as one space, and rows with a null conv_id are one conversation.  An
    empty table gives empty results.
    """
    session.shared_dir(conversations.sparkSession)
    tables = text_udf(piece_tables, "array<array<bigint>>")
    states = text_udf(piece_states, "struct<cost:bigint,states:array<int>>")
    edits = text_udf(piece_edits, "array<string>")
    keyed = with_keys(conversations)
    initial = F.substring("role", 1, 1)
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    slim = keyed.select(
        "conv_id", "talk", "turn", "role", "content", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        (~F.col("text").rlike(WORD)).alias("blank"), (~last.isin(".", "!", "?")).alias("cut_off"))
    order = ["talk", F.asc_nulls_first("turn"), "role", "content"]
    # Ranges also split long conversations.  A checkpoint keeps its partitions, so rows keep their numbers.
    ordered = slim.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint().withColumn("row", F.monotonically_increasing_id())
    first = ordered.groupBy("talk", "content").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("is_first"))
    duplicate = ~F.col("blank") & F.col("is_first").isNull()
    code = F.when(F.col("blank") | duplicate, "-").when(F.col("cut_off"), F.upper("initial")).otherwise(F.col("initial"))
    marked = stored(ordered.join(first, "row", "left").select(
        "conv_id", "talk", "turn", "content", "initial", "row", "blank", duplicate.alias("duplicate"), code.alias("code"),
        F.expr(f"row div {ROWS_PER_PIECE}").alias("piece")))

    in_order = F.sort_array(F.collect_list(F.struct("row", "initial", "code")))
    pieces = marked.groupBy("talk", "piece").agg(
        in_order.alias("rows"), F.count_if("blank").alias("blank"), F.count_if("duplicate").alias("duplicate"),
        F.count_if(F.col("code").rlike("[A-Z]")).alias("truncated"), F.first("conv_id", True).alias("conv_id"))
    pieces = pieces.select(
        "*", F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.code", "").alias("codes"), F.col("rows")[0]["row"].alias("first_row"))
    pieces = stored(pieces.select(*[c for c in pieces.columns if c != "rows"], tables("codes").alias("table")))

    def illegal_pairs(initials: Column) -> Column:
        """Neighbours that cannot follow each other: all pairs but the sound ones, each counted where it starts."""
        sound = functools.reduce(lambda a, b: a + b, [F.regexp_count(initials, F.lit(f"{a}(?={b})")) for a, b in sorted(SOUND_PAIRS)])
        return F.length(initials) - 1 - sound

    listed = F.sort_array(F.collect_list(F.struct(
        "first_row", "piece", "table", F.substring("initials", 1, 1).alias("head"), F.substring("initials", -1, 1).alias("tail"))))
    talks = pieces.groupBy("talk").agg(
        F.first("conv_id", True).alias("conv_id"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")],
        F.sum(illegal_pairs(F.col("initials"))).alias("within"), listed.alias("pieces"))
    ends = F.transform(F.sequence(F.lit(1), F.size("pieces") - 1), lambda i: F.concat(
        F.element_at("pieces", i)["tail"], F.element_at("pieces", i + 1)["head"]))
    across = F.when(F.size("pieces") > 1, F.size(F.filter(ends, lambda x: ~x.isin(*SOUND_PAIRS)))).otherwise(0)
    talks = stored(talks.select(
        "talk", "conv_id", "blank", "duplicate", "truncated", (F.col("within") + across).alias("illegal"),
        F.col("pieces.piece").alias("pieces"), states("pieces.table").alias("path")))

    path = talks.select("talk", F.size("pieces").alias("n"), "path.states", F.posexplode("pieces").alias("at", "piece")).select(
        "talk", "piece", "at", F.col("states")[F.col("at")].alias("start"), F.col("states")[F.col("at") + 1].alias("end"),
        (F.col("at") + 1 == F.col("n")).alias("is_last"))
    edited = stored(pieces.join(path, ["talk", "piece"]).select(
        "talk", "at", "first_row", edits("codes", "start", "end", "is_last").alias("edits")))
    audits = edited.groupBy("talk").agg(
        F.translate(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", F.array_join("edits", "").alias("edits")))),
                                             lambda x: x["edits"]), ""), "uaUA", "IIRR").alias("audit"))

    # What stays of each row, with its text.  A role and text stay at most once in a conversation.
    rows = edited.select("first_row", F.posexplode("edits").alias("at", "edits")).select((F.col("first_row") + F.col("at")).alias("row"), "edits")
    steps = marked.join(rows, "row").select(
        "conv_id", "talk", "content", "row", F.posexplode(F.split("edits", "")).alias("step", "edit")).filter(F.col("edit").isin(*"KuaUA"))
    stay = F.col("edit").isin(*"KUA")
    texts = keyed.groupBy("talk", "content").agg(F.first("role").alias("old_role"), F.first("text").alias("text"))
    kept = steps.filter(stay).join(texts, ["talk", "content"]).select("conv_id", "talk", "row", "step", "edit", "old_role", "text")
    new = steps.filter(~stay).select("conv_id", "talk", "row", "step", "edit", F.lit(None).cast("string").alias("old_role"), F.lit("").alias("text"))
    new_role = F.when(F.lower("edit") == "u", ROLES["u"]).when(F.lower("edit") == "a", ROLES["a"]).otherwise(F.col("old_role"))
    repaired = kept.unionByName(new).select("conv_id", "talk", "row", "step", F.translate("edit", "uaUA", "IIRR").alias("edit"), new_role.alias("role"), "text")

    lines = repaired.select("talk", "row", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    hashes = lines.repartition("talk").sortWithinPartitions("talk", "row", "step").select("talk", "line").mapInPandas(digests, "talk string, sha256 string")
    turns = marked.groupBy("talk").agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    reports = talks.join(turns, "talk").join(audits, "talk").join(hashes, "talk", "left").select(
        "conv_id", F.col("gaps").cast("long").alias("gaps"), "blank", "duplicate", "truncated", F.col("illegal").cast("long").alias("illegal"),
        F.col("path.cost").alias("cost"), "audit", F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
    return reports, repaired.drop("talk")
