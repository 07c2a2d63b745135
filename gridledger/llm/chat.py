"""Recover who speaks in raw chat transcripts, and render the turns in one canonical form.

A hidden Markov model runs over the lines of a transcript.  Its states are the first and the
further lines of each role's turns; what it sees of a line is the kind of speaker marker, whether
it asks, and how long it is.  Viterbi finds the likeliest states, so lines without a marker get
their role from what surrounds them.

Long transcripts are decoded in blocks: each block is first summed up as the best score from
every state before it to every state at its end.  Chaining these fixes the states at the block
borders, and then each block is decoded by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from .._shipping import ship_by_value
from .storage import staged

ship_by_value(__name__)

ROLES = ("user", "assistant", "system")
#: Names under which transcripts mark the speakers of each role.
NAMES = {
    "user": "user|human|customer|client|question|prompt|you|me|q",
    "assistant": "assistant|ai|bot|agent|model|answer|a",
    "system": "system|instructions?",
}
_MARKER = r"(?i)^\s*[\[<*#(]*\s*(?:%s)\s*[\])*>]*\s*(?:[:>|]|\])\s*"
#: Chance that the next turn is the other speaker's, and of a system turn in between.
ALTERNATE, SYSTEM = 0.97, 0.01
SYMBOLS = (len(ROLES) + 2) * 6


def _marker(names: str) -> str:
    return _MARKER % names


def line_symbol(line: Column) -> Column:
    """The number of the features that the model sees of a line."""
    marker = F.lit(len(ROLES) + 1)
    for code, names in reversed([*enumerate(NAMES.values()), (len(ROLES), r"[\p{L}\p{N}_ ]{1,20}")]):
        marker = F.when(line.rlike(_marker(names)), code).otherwise(marker)
    size = F.when(F.length(line) < 60, 0).when(F.length(line) < 240, 1).otherwise(2)
    return (marker * 6 + size * 2 + line.rlike(r"[?？]\s*$").cast("int")).cast("int")


class Model:
    """Log probabilities: ``first`` state, ``move`` between states, and ``shows`` a symbol.  State
    ``2 * role`` is the first line of a turn, the next number a further line."""

    def __init__(self, counts: np.ndarray):
        counts = counts + 0.5
        self.shows = np.log(counts / counts.sum(1, keepdims=True))
        states = 2 * len(ROLES)
        move, lines = np.full((states, states), 1e-9), counts.sum(1)
        for role in range(len(ROLES)):
            ends = lines[2 * role] / (lines[2 * role] + lines[2 * role + 1])
            for state in (2 * role, 2 * role + 1):
                move[state, 2 * role + 1] = 1 - ends
                for following in range(len(ROLES)):
                    other = ALTERNATE if following == (1 - role if role < 2 else 0) else SYSTEM if following == 2 else 1 - ALTERNATE - SYSTEM
                    move[state, 2 * following] = ends * other
        self.move = np.log(move / move.sum(1, keepdims=True))
        self.first = np.log(np.array([0.6, 1e-6, 0.2, 1e-6, 0.2, 1e-6]))

    def summary(self, symbols: np.ndarray) -> np.ndarray:
        """Best score from each state before the block, or from nothing (last row), to each at its end."""
        best = np.vstack([self.move, self.first]) + self.shows[:, symbols[0]]
        for symbol in symbols[1:]:
            best = (best[:, :, None] + self.move).max(1) + self.shows[:, symbol]
        return best

    def decode(self, symbols: np.ndarray, before: int, last: int) -> np.ndarray:
        """The likeliest states of a block between the state before it and its last one."""
        score, back = (self.first if before < 0 else self.move[before]) + self.shows[:, symbols[0]], []
        for symbol in symbols[1:]:
            steps = score[:, None] + self.move
            back.append(steps.argmax(0))
            score = steps.max(0) + self.shows[:, symbol]
        states = [last]
        for come_from in reversed(back):
            states.append(int(come_from[states[-1]]))
        return np.array(states[::-1])


def fit(labelled: DataFrame) -> Model:
    """Learn from ``labelled(line, role, is_first)``; lines of other roles are left out."""
    role = F.coalesce(*(F.when(F.lower("role") == r, 2 * i) for i, r in enumerate(ROLES)))
    state = (role + F.when(F.col("is_first"), 0).otherwise(1)).alias("state")
    counts = np.zeros((2 * len(ROLES), SYMBOLS))
    for row in labelled.select(state, line_symbol(F.coalesce("line", F.lit(""))).alias("symbol")).where("state is not null").groupBy("state", "symbol").count().collect():
        counts[row["state"], row["symbol"]] = row["count"]
    return Model(counts)


def _runs(batches, size: int):
    """Rows that follow each other with the same first ``size`` values, as columns."""
    held, key = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = list(zip(*(batch.column(c).to_pylist() for c in range(size))))
        cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if held and keys[a] != key:
                yield key, pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            key = keys[a]
    if held:
        yield key, pa.Table.from_batches(held)


def _written(columns: list[list], names: list[str], types: list[pa.DataType]):
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _gathered(rows, names: list[str], types: list[pa.DataType]):
    """Batches from an iterator of column lists of equal length."""
    held = [[] for _ in names]
    for columns in rows:
        for own, new in zip(held, columns):
            own.extend(new)
        if len(held[0]) >= 20_000:
            yield _written(held, names, types)
            held = [[] for _ in names]
    yield _written(held, names, types)


def speaker_states(lines: DataFrame, model: Model) -> DataFrame:
    """``(conv_id, line_no, line, state)`` for all ``lines(conv_id, line_no, line)``."""
    own = lines.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("line_no").cast("long").alias("line_no"), F.coalesce("line", F.lit("")).alias("line"))
    # Ranges cut long transcripts, and the cut stays fixed once written.
    cut = staged(own.repartitionByRange("conv_id", "line_no", "line").withColumn("block", F.spark_partition_id()).withColumn("symbol", line_symbol(F.col("line"))))
    order = ["conv_id", "block", "line_no", "line"]
    i32, i64 = pa.int32(), pa.int64()

    def summaries(batches):
        rows = (([c], [b], [model.summary(t.column("symbol").to_numpy()).ravel().tolist()]) for (c, b), t in _runs(batches, 2))
        yield from _gathered(rows, ["conv_id", "block", "best"], [i64, i32, pa.list_(pa.float64())])

    def borders(batches):
        def chained():
            for (conv,), blocks in _runs(batches, 1):
                score, back = None, []
                for best in blocks.column("best").to_pylist():
                    best = np.array(best).reshape(-1, 2 * len(ROLES))
                    steps = best[-1:] if score is None else score[:, None] + best[:-1]
                    back.append(steps.argmax(0))
                    score = steps.max(0)
                last = [int(score.argmax())]
                for come_from in reversed(back[1:]):
                    last.append(int(come_from[last[-1]]))
                last.reverse()
                yield [conv] * len(last), blocks.column("block").to_pylist(), [-1, *last[:-1]], last

        yield from _gathered(chained(), ["conv_id", "block", "before", "last"], [i64, i32, i32, i32])

    def decoded(batches):
        def rows():
            for (conv, _), t in _runs(batches, 2):
                states = model.decode(t.column("symbol").to_numpy(), t.column("before")[0].as_py(), t.column("last")[0].as_py())
                yield [conv] * t.num_rows, t.column("line_no").to_pylist(), t.column("line").to_pylist(), states.tolist()

        yield from _gathered(rows(), ["conv_id", "line_no", "line", "state"], [i64, i64, pa.string(), i32])

    blocks = cut.repartition("conv_id", "block").sortWithinPartitions(*order).select("conv_id", "block", "symbol").mapInArrow(summaries, "conv_id long, block int, best array<double>")
    ends = blocks.repartition("conv_id").sortWithinPartitions("conv_id", "block").mapInArrow(borders, "conv_id long, block int, before int, last int")
    ends = ends.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), "before", "last")
    joined = cut.join(ends, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    ready = joined.repartition("conv_id", "block").sortWithinPartitions(*order).select("conv_id", "block", "line_no", "line", "symbol", "before", "last")
    return ready.mapInArrow(decoded, "conv_id long, line_no long, line string, state int")


def canonical_turns(lines: DataFrame, model: Model) -> DataFrame:
    """``(conv_id, first_line, role, text, rendered)``: the turns of each transcript, without
    speaker markers, and rendered as ``<|role|>``, the text and ``<|end|>`` on lines of their own.

    Lines are ordered by ``line_no``; equal numbers by their text.  Null lines count as empty, and
    lines without ``conv_id`` form one transcript.  No lines give no turns.
    """
    states = staged(speaker_states(lines, model))
    # A turn is known by its first line.  The last turn before each range of lines is carried on.
    spans = states.withColumn("span", F.floor(F.col("line_no") / 4096))
    started = F.when(F.col("state") % 2 == 0, F.col("line_no"))
    earlier = Window.partitionBy("conv_id").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.groupBy("conv_id", "span").agg(F.max(started).alias("last")).withColumn("carried", F.max("last").over(earlier))
    carried = carried.select(F.col("conv_id").alias("c"), F.col("span").alias("s"), "carried")
    inside = Window.partitionBy("conv_id", "span").orderBy("line_no", "line").rowsBetween(Window.unboundedPreceding, 0)
    placed = spans.withColumn("own", F.max(started).over(inside)).join(carried, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("span") == F.col("s")))
    placed = placed.withColumn("first_line", F.coalesce("own", "carried", F.lit(0)))
    marked = F.regexp_replace("line", _marker("|".join(NAMES.values())), "")
    text = F.when(F.col("state") % 2 == 0, marked).otherwise(F.col("line"))
    turns = placed.groupBy("conv_id", "first_line").agg(
        F.min(F.struct("line_no", "line", F.floor(F.col("state") / 2).alias("role"))).getField("role").alias("role"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("line_no", "line", text.alias("text")))), lambda x: x["text"]), "\n").alias("text"),
    )
    role = F.element_at(F.array(*map(F.lit, ROLES)), (F.col("role") + 1).cast("int"))
    return turns.select("conv_id", "first_line", role.alias("role"), "text", F.concat(F.lit("<|"), role, F.lit("|>\n"), F.col("text"), F.lit("\n<|end|>")).alias("rendered"))
