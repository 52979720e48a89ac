"""Chat transcripts with legal turns: the cheapest repair of roles, then the rendered text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from geotrends.sources import work_root

ROLES = ["user", "assistant", "system"]
# What may follow what; "start" is the state before the first turn.
STATES = ["start", *ROLES]
LEGAL = {("start", "system"), ("start", "user"), ("system", "user"), ("user", "assistant"), ("assistant", "user")}
KEEP, MERGE, INSERT, RELABEL = "keep", "merge", "insert", "relabel"
COSTS = {KEEP: 0, MERGE: 2, INSERT: 3, RELABEL: 4}
# A turn whose role is null or unknown is relabelled at a lower cost.
UNKNOWN_COST = 1
BATCH_CHARS = 4_000_000
# Turns in one part of a conversation.
PART_TURNS = 1000
OPEN, CLOSE = "<|im_start|>{}\n", "<|im_end|>\n"


def moves(role: str | None) -> list[tuple[int, int, int, str]]:
    """``(state before, state after, cost, action)`` for a turn of the given role."""
    found = []
    for i, before in enumerate(STATES):
        for j, after in enumerate(STATES[1:], 1):
            price = 0 if role == after else COSTS[RELABEL] if role in ROLES else UNKNOWN_COST
            action = KEEP if role == after else RELABEL
            if (before, after) in LEGAL:
                found.append((i, j, price, action))
            elif before == after:
                found.append((i, j, price + COSTS[MERGE], MERGE))
            elif any((before, x) in LEGAL and (x, after) in LEGAL for x in ROLES):
                found.append((i, j, price + COSTS[INSERT], INSERT))
    return found


MOVES = {role: moves(role) for role in [None, *ROLES]}
STEP = {}
for _role, _moves in MOVES.items():
    STEP[_role] = np.full((len(STATES), len(STATES)), np.inf)
    for _i, _j, _cost, _ in _moves:
        STEP[_role][_i, _j] = _cost


def known(role: str | None) -> str | None:
    """The role in lower case without white space around it; None unless it is one of ``ROLES``."""
    role = (role or "").strip().lower()
    return role if role in ROLES else None


def transfer(roles: list[str | None]) -> np.ndarray:
    """Least cost of a run of turns from each state to each state."""
    total = np.where(np.eye(len(STATES), dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + STEP[role][None]).min(axis=1)
    return total


def repair(roles: list[str | None], start: int = 0, end: int | None = None) -> list[tuple[int, int, str]]:
    """The cheapest ``(state before, state after, action)`` for every turn, by dynamic programming.

    Of equally cheap repairs, the one with earlier states in ``STATES`` is taken.
    """
    costs = np.full(len(STATES), np.inf)
    costs[start] = 0
    came = []
    for role in roles:
        options = costs[:, None] + STEP[role]
        came.append(options.argmin(axis=0))
        costs = options.min(axis=0)
    state = int(costs.argmin()) if end is None else end
    path = []
    for role, before in zip(reversed(roles), reversed(came)):
        i = int(before[state])
        path.append((i, state, next(a for p, q, _, a in MOVES[role] if (p, q) == (i, state))))
        state = i
    return path[::-1]


def render(texts: list[str | None], path: list[tuple[int, int, str]], is_last: bool) -> str:
    """The turns as chat markup; a message is closed where the next one starts or the transcript ends."""
    parts = []
    for text, (before, after, action) in zip(texts, path):
        if before == after:
            parts.append("\n\n")
        else:
            if before:
                parts.append(CLOSE)
            if (STATES[before], STATES[after]) not in LEGAL:
                between = next(x for x in ROLES if (STATES[before], x) in LEGAL and (x, STATES[after]) in LEGAL)
                parts += [OPEN.format(between), CLOSE]
            parts.append(OPEN.format(STATES[after]))
        parts.append(text or "")
    return "".join(parts) + (CLOSE if is_last else "")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, list[str | None], list[str | None]]]:
    """``(part, conv_id, roles, texts)`` for each run of turns of one conversation; rows come sorted."""
    key, roles, texts = None, [], []
    for batch in batches:
        for part, conv, role, text in zip(*(batch.column(n).to_pylist() for n in ("part", "conv_id", "role", "text"))):
            if (part, conv) != key and roles:
                yield *key, roles, texts
                roles, texts = [], []
            key = (part, conv)
            roles.append(known(role))
            texts.append(text)
    if roles:
        yield *key, roles, texts


def _transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.schema([("part", pa.int32()), ("conv_id", pa.int64()), ("costs", pa.list_(pa.float64()))])
    for part, conv, roles, _ in _conversations(batches):
        yield pa.RecordBatch.from_pylist([{"part": part, "conv_id": conv, "costs": transfer(roles).ravel().tolist()}], kind)


def format_chats(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """Repair and render every conversation: ``(conv_id, part, text, n_turns, n_repairs)``.

    A legal transcript has at most one system turn, first, and then user and
    assistant in turn, user first.  Two turns of one role in a row are merged, a
    missing turn is inserted empty, or a role is changed, whichever is cheapest
    over the whole conversation.  Turns are ordered by number (null first), role
    and text; exact repeats of a turn count once, and a null text is an empty
    turn.  Rows without a conversation id form one conversation.  Other columns
    are ignored.

    A conversation of more than ``PART_TURNS`` turns is cut after every so many:
    concatenated by ``part``, from 0, the texts are the whole transcript.  Only such
    conversations need cost matrices, a small one for each part.  Where the cuts lie
    doesn't depend on how rows are dealt to tasks.
    """
    spark = turns.sparkSession
    work_root(spark)
    rows = turns.select(F.col(conv_id).cast("long").alias("conv_id"), F.col(turn).cast("long").alias("turn"),
                        F.col(role).alias("role"), F.col(text).alias("text")).distinct()
    order = ["conv_id", "turn", "role", "text"]
    # Turns are counted within tasks that hold a range of them each, then on from task to task.
    ranged = rows.repartitionByRange(*order).withColumn("task", F.spark_partition_id()).checkpoint()
    runs = ranged.groupBy("conv_id", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("conv_id").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    # Only the first conversation of a task can have begun in an earlier one.
    begun = (runs.select(F.col("conv_id").alias("_conv"), F.col("task").alias("_task"), F.sum("n").over(earlier).alias("ahead"))
             .where("ahead is not null"))
    place = F.row_number().over(Window.partitionBy("conv_id", "task").orderBy(*order)) - 1
    numbered = (ranged.withColumn("place", place)
                .join(F.broadcast(begun), ranged.conv_id.eqNullSafe(begun["_conv"]) & (F.col("task") == F.col("_task")), "left"))
    part = F.floor((F.col("place") + F.coalesce("ahead", F.lit(0))) / PART_TURNS).cast("int")
    dealt = (numbered.select(*rows.columns, part.alias("part")).repartition("conv_id", "part")
             .sortWithinPartitions("conv_id", "part", *order[1:]).checkpoint())
    pieces = dealt.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    crossing = pieces.groupBy("conv_id").agg(F.count("*").alias("parts")).where("parts > 1").select("conv_id")
    cut = dealt.join(F.broadcast(crossing), dealt.conv_id.eqNullSafe(crossing.conv_id), "left_semi")
    matrices = (cut.select("part", "conv_id", "role", F.lit("").alias("text"))
                .mapInArrow(_transfers, "part int, conv_id long, costs array<double>").orderBy("conv_id", "part").collect())
    states = spark.sparkContext.broadcast(cut_states([(r.conv_id, r.part, r.costs) for r in matrices]))

    kind = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("text", pa.string()), ("n_turns", pa.int64()),
                      ("n_repairs", pa.int64())])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, chars = [], 0
        for part, conv, roles, texts in _conversations(batches):
            start, end, is_last = states.value.get((conv, part), (0, None, True))
            path = repair(roles, start, end)
            held.append({"conv_id": conv, "part": part, "text": render(texts, path, is_last), "n_turns": len(path),
                         "n_repairs": sum(action != KEEP for _, _, action in path)})
            chars += len(held[-1]["text"])
            if chars > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(held, kind)
                held, chars = [], 0
        if held:
            yield pa.RecordBatch.from_pylist(held, kind)

    return dealt.mapInArrow(write, "conv_id long, part int, text string, n_turns long, n_repairs long")


def cut_states(matrices: list[tuple[int | None, int, list[float]]]) -> dict[tuple[int | None, int], tuple[int, int, bool]]:
    """The cheapest states at the cuts of each conversation: ``(state before, state after, is last)`` per part."""
    by_conversation: dict[int | None, list[tuple[int, np.ndarray]]] = {}
    for conv, part, costs in matrices:
        by_conversation.setdefault(conv, []).append((part, np.reshape(costs, (len(STATES), len(STATES)))))
    found = {}
    for conv, parts in by_conversation.items():
        costs, came = np.where(np.arange(len(STATES)) == 0, 0.0, np.inf), []
        for _, matrix in parts:
            options = costs[:, None] + matrix
            came.append(options.argmin(axis=0))
            costs = options.min(axis=0)
        state = int(costs.argmin())
        for i, ((part, _), before) in reversed(list(enumerate(zip(parts, came)))):
            found[conv, part] = (int(before[state]), state, i == len(parts) - 1)
            state = int(before[state])
    return found


def format_chats_job(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation under ``base`` as chat markup with legal turns."""
    return format_chats(spark.read.parquet(f"{base}/conversations.parquet"))
