"""Roles and turns recovered from plain chat transcripts.

Transcripts come as lines; who speaks shows in markers such as ``User:`` or
``### Assistant``, which are written in many ways, are sometimes missing, and also
occur inside messages.  A hidden Markov model has a state for the first line
and one for further lines of each role.  Its probabilities are counted on
labelled transcripts; the Viterbi path gives each line its state, and the lines of
a turn are rendered in one canonical form.

No task holds a long transcript whole.  It is cut into stretches: each is summed up
by the best score between any two states at its borders, these sums tell in which
state every stretch truly begins and ends, and then all stretches are decoded at the
same time.  Scores are whole numbers, so the path does not depend on the cuts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eraweave.sources.catalog import materialize

ROLES = ("system", "user", "assistant")
#: Words that name a role in a marker.
MARKER_WORDS = (
    ("system", "system|instructions?|context"),
    ("user", "user|human|customer|question|q|you|me"),
    ("assistant", "assistant|ai|bot|model|agent|answer|a"),
)
#: Lines of a stretch.
STRETCH = 100_000
#: Scores are log probabilities in millionths; this one stands for a path that cannot be.
_SCALE, _NEVER = 1_000_000, -(1 << 60)

_MARKER = r"(?i)^\s*(?:[#*>\[<|]+\s*)?({})\s*(?:[\]>|*]+\s*:?|:)\s*"
_BARE_MARKER = r"(?i)^\s*#+\s*({})\s*:?\s*$"
_ANY_NAME = r"\p{L}[\p{L} .'-]{0,30}"
_KINDS, _SHAPES = 5, 4


def line_kind(line: Column) -> Column:
    """The line's features as one number: which marker starts it, and its shape (empty, question, short, long)."""
    kind = F.when(line.rlike(_MARKER.format(_ANY_NAME)), 4).otherwise(0)
    for k, (_, words) in enumerate(MARKER_WORDS, 1):
        kind = F.when(line.rlike(_MARKER.format(words)) | line.rlike(_BARE_MARKER.format(words)), k).otherwise(kind)
    shape = F.when(F.trim(line) == "", 0).when(line.rlike(r"\?\s*$"), 1).when(F.length(line) < 80, 2).otherwise(3)
    return (kind * _SHAPES + shape).cast("int")


def _stretch() -> Column:
    return F.coalesce(F.floor(F.col("line_no") / STRETCH), F.lit(0)).cast("long").alias("stretch")


def learn_roles(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Scores of steps between states (the last row starts a transcript) and of features in each state.

    ``labelled`` holds ``transcript``, ``line_no``, ``line``, ``role`` and ``opens``
    (whether the line starts a turn); lines of other roles are not learned from.
    """
    names = F.array(*map(F.lit, ROLES))
    state = 2 * (F.array_position(names, F.col("role")) - 1) + F.when(F.col("opens"), 0).otherwise(1)
    lines = labelled.where(F.col("role").isin(*ROLES)).select(
        "transcript", _stretch(), "line_no", state.cast("int").alias("state"), line_kind(F.coalesce("line", F.lit(""))).alias("kind")
    )
    # The first line of a further stretch follows the last one of the stretch before.
    by_stretch = Window.partitionBy("transcript").orderBy("stretch")
    lasts = lines.groupBy("transcript", "stretch").agg(F.max_by("state", "line_no").alias("last"))
    lasts = lasts.withColumn("last", F.lag("last").over(by_stretch)).where("last IS NOT NULL")
    order = Window.partitionBy("transcript", "stretch").orderBy("line_no")
    lines = lines.withColumn("before", F.lag("state").over(order)).join(lasts, ["transcript", "stretch"], "left")
    lines = lines.withColumn("before", F.coalesce("before", "last", F.lit(2 * len(ROLES))))
    steps = np.full((2 * len(ROLES) + 1, 2 * len(ROLES)), 0.1)
    shown = np.full((2 * len(ROLES), _KINDS * _SHAPES), 0.1)
    for row in lines.groupBy("before", "state", "kind").count().collect():
        steps[row.before, row.state] += row["count"]
        shown[row.state, row.kind] += row["count"]
    return tuple(np.rint(_SCALE * np.log(n / n.sum(1, keepdims=True))).astype(np.int64) for n in (steps, shown))


def likeliest_states(
    kinds: np.ndarray, steps: np.ndarray, shown: np.ndarray, scores: np.ndarray | None = None, end: int | None = None
) -> np.ndarray:
    """The Viterbi path through a sequence of line features, led by the state before them.

    ``scores`` holds the best score of each state before the sequence (by default a
    transcript starts here), and ``end`` the state of the last line (by default the best).
    """
    if scores is None:
        scores = np.array([_NEVER] * len(shown) + [0])
    came = np.zeros((len(kinds), len(shown)), np.int8)
    for k, kind in enumerate(kinds):
        ways = scores[:, None] + steps[: len(scores)]
        came[k] = ways.argmax(0)
        scores = ways.max(0) + shown[:, kind]
    path = np.empty(len(kinds) + 1, np.int64)
    path[-1] = scores.argmax() if end is None else end
    for k in range(len(kinds), 0, -1):
        path[k - 1] = came[k - 1, path[k]]
    return path


def border_scores(kinds: np.ndarray, steps: np.ndarray, shown: np.ndarray) -> np.ndarray:
    """The best score of a path through the lines from each state before them to each state of the last one."""
    best = steps + shown[:, kinds[0]]
    for kind in kinds[1:]:
        best = (best[:, :, None] + steps[:-1]).max(1) + shown[:, kind]
    return best


def _each_stretch(work, schema: pa.Schema):
    """Apply ``work`` to the rows of every (transcript, stretch), from sorted rows; it returns rows of ``schema``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            out = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if rows and rows[-1][:2] != row[:2]:
                    out += work(rows)
                    rows = []
                rows.append(row)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in out], schema)
        if rows:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in work(rows)], schema)

    return run


_KEY = [("transcript", pa.int64()), ("stretch", pa.int64())]


def _borders(lines: DataFrame, steps: np.ndarray, shown: np.ndarray) -> DataFrame:
    """For every stretch of long transcripts the ``scores`` of the states before it and the state in which it ends."""
    states = len(shown)

    def kinds(rows: list[tuple]) -> np.ndarray:
        return np.array([r[4] for r in rows])

    def summed(rows: list[tuple]) -> list[tuple]:
        return [(*rows[0][:2], border_scores(kinds(rows), steps, shown).ravel().tolist())]

    def forward(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("stretch", ignore_index=True)
        scores, before = np.array([_NEVER] * states + [0]), []
        for best in pdf["best"]:
            before.append(scores)
            scores = np.append((scores[:, None] + np.reshape(best, (states + 1, states))).max(0), _NEVER)
        return pd.DataFrame({"transcript": pdf["transcript"], "stretch": pdf["stretch"], "scores": before, "last": int(scores.argmax())})

    def led_by(rows: list[tuple]) -> list[tuple]:
        """The state before the stretch for every state in which it may end."""
        scores = np.array(rows[0][5])
        return [(*rows[0][:2], [int(likeliest_states(kinds(rows), steps, shown, scores, e)[0]) for e in range(states)], scores.tolist(), rows[0][6])]

    def backward(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("stretch", ascending=False, ignore_index=True)
        ends = [int(pdf["last"].iloc[0])]
        for led in pdf["led_by"][:-1]:
            ends.append(int(led[ends[-1]]))
        return pd.DataFrame({"transcript": pdf["transcript"], "stretch": pdf["stretch"], "scores": pdf["scores"], "end": ends})

    # One row for each stretch from here on.
    sums = lines.mapInArrow(_each_stretch(summed, pa.schema([*_KEY, ("best", pa.list_(pa.int64()))])), "transcript long, stretch long, best array<long>")
    scored = materialize(
        sums.groupBy("transcript").applyInPandas(forward, "transcript long, stretch long, scores array<long>, last int"), "stretch_scores"
    )
    schema = pa.schema([*_KEY, ("led_by", pa.list_(pa.int32())), ("scores", pa.list_(pa.int64())), ("last", pa.int32())])
    led = _in_order(_beside(lines, scored)).mapInArrow(
        _each_stretch(led_by, schema), "transcript long, stretch long, led_by array<int>, scores array<long>, last int"
    )
    ends = led.groupBy("transcript").applyInPandas(backward, "transcript long, stretch long, scores array<long>, end int")
    return materialize(ends, "stretch_ends")


def _beside(lines: DataFrame, stretches: DataFrame) -> DataFrame:
    """The lines with the columns of their stretch, where it has any; a NULL transcript is one as well."""
    s = stretches.withColumnsRenamed({"transcript": "_transcript", "stretch": "_stretch"})
    same = F.col("transcript").eqNullSafe(F.col("_transcript")) & (F.col("stretch") == F.col("_stretch"))
    return lines.join(s, same, "left").drop("_transcript", "_stretch")


def _in_order(lines: DataFrame) -> DataFrame:
    return lines.repartition("transcript", "stretch").sortWithinPartitions("transcript", "stretch", "line_no", "line")


def _turns(steps: np.ndarray, shown: np.ndarray):
    """The turns of a stretch, numbered from 0; number -1 goes on with the turn before the stretch."""

    def decoded(rows: list[tuple]) -> list[tuple]:
        scores, end = rows[0][5:]
        path = likeliest_states(np.array([r[4] for r in rows]), steps, shown, None if scores is None else np.array(scores), end)
        out: list[tuple] = []
        number = -1
        for before, state, row in zip(path[:-1], path[1:], rows, strict=True):
            opens = state % 2 == 0 or before // 2 != state // 2
            number += int(opens)
            if opens or not out:
                out.append((*row[:2], number, ROLES[state // 2], []))
            out[-1][4].append(row[3])
        return [(*o[:4], "\n".join(o[4])) for o in out]

    return _each_stretch(decoded, pa.schema([*_KEY, ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())]))


def recover_turns(lines: DataFrame, labelled: DataFrame) -> DataFrame:
    """The turns of all transcripts: ``transcript``, ``turn`` (from 0), ``role``, ``text`` without its marker, ``rendered``.

    Only one marker is taken off a turn, and only one that names its role; what
    looks like a marker after it belongs to the message.
    ``lines`` holds ``transcript``, ``line_no`` and ``line``; ``labelled`` as in
    ``learn_roles``.  A NULL line is an empty one; lines without a transcript
    or number form the transcript NULL or come first.  Repeated lines are kept,
    and further columns are ignored.
    """
    steps, shown = learn_roles(labelled)
    line = F.coalesce(F.col("line").cast("string"), F.lit(""))
    placed = lines.select(
        F.col("transcript").cast("long"), _stretch(), F.col("line_no").cast("long").alias("line_no"), line.alias("line"), line_kind(line).alias("kind")
    )
    schema = "transcript long, stretch long, turn long, role string, text string"
    several = materialize(placed.where("stretch != 0").select("transcript").distinct(), "long_transcripts")
    if several.isEmpty():
        whole = placed.withColumns({"scores": F.lit(None).cast("array<long>"), "end": F.lit(None).cast("int")})
        turns = _in_order(whole).mapInArrow(_turns(steps, shown), schema)
    else:
        long = placed.join(several.withColumnRenamed("transcript", "_long"), F.col("transcript").eqNullSafe(F.col("_long")), "left_semi")
        borders = _borders(_in_order(long), steps, shown)
        pieces = materialize(_in_order(_beside(placed, borders)).mapInArrow(_turns(steps, shown), schema), "turn_pieces")
        # Turns are counted by stretch, and a turn that goes on in further stretches is put together.
        opened = pieces.groupBy("transcript", "stretch").agg((F.max("turn") + 1).alias("opened"))
        earlier = Window.partitionBy("transcript").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
        firsts = opened.withColumn("first", F.sum("opened").over(earlier)).where("first IS NOT NULL").drop("opened")
        numbered = _beside(pieces, firsts).withColumn("turn", F.col("turn") + F.coalesce("first", F.lit(0)))
        parts = F.sort_array(F.collect_list(F.struct("stretch", "text")))
        turns = numbered.groupBy("transcript", "turn").agg(F.first("role").alias("role"), F.array_join(parts["text"], "\n").alias("text"))
    text = F.col("text")
    for role, words in MARKER_WORDS:
        alone = _BARE_MARKER.format(words).replace(r"\s*$", r"\s*(?:\n|$)")
        marker = F.when(F.col("text").rlike(alone), alone).otherwise(_MARKER.format(words))
        text = F.when(F.col("role") == role, F.regexp_replace("text", marker, F.lit(""))).otherwise(text)
    return turns.select(
        "transcript",
        "turn",
        "role",
        text.alias("text"),
        F.concat(F.lit("<|"), "role", F.lit("|>\n"), text, F.lit("\n<|end|>")).alias("rendered"),
    )
