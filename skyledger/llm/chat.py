"""Read raw chat transcripts and write them in one format.

A hidden Markov model recovers who speaks. Its states are a role and whether
a line opens a turn; what it sees of a line is the speaker marker, if there is
one, and a few traits of the line. So turns without a marker, or with an
ambiguous one, get the role that fits best between their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.texts import slices

ROLES = ("system", "user", "assistant")
# Speaker names as transcripts write them, lower case.
SPEAKERS = {
    "system": "system", "instructions": "system",
    "user": "user", "human": "user", "q": "user", "question": "user", "customer": "user",
    "assistant": "assistant", "ai": "assistant", "bot": "assistant", "a": "assistant",
    "answer": "assistant", "agent": "assistant",
}
# "User:", "[user]", "### User:", "<|user|>" and "**User**:" at the start of a line.
_MARKER = regex.compile(
    r"\s*(?:#{1,4}\s*(\w+)\s*:?(?=\s|$)|<\|(\w+)\|>|\[(\w+)\]:?|\*\*(\w+)\*\*:?|(\w+)\s*:)\s*")
_MARKERS = (None, *ROLES)
SYMBOLS = len(_MARKERS) * 8
STATES = 2 * len(ROLES)


def marker(line: str) -> tuple[str | None, str]:
    """The role that the line's marker names, if any, and the line without it."""
    found = _MARKER.match(line)
    name = next((g for g in found.groups() if g), "").lower() if found else ""
    return (SPEAKERS[name], line[found.end():]) if name in SPEAKERS else (None, line)


def symbols(lines: list[str]) -> np.ndarray:
    """What the model sees of each line: marker, first after a gap, question, long."""
    seen, gap = [], True
    for line in lines:
        role, rest = marker(line)
        seen.append(_MARKERS.index(role) * 8 + 4 * gap + 2 * rest.rstrip().endswith("?")
                    + (len(rest) > 200))
        gap = not line.strip()
    return np.array(seen, np.int64)


@dataclass
class RoleModel:
    """Log chances of the first state, of the next state, and of a symbol."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray

    def states(self, seen: np.ndarray) -> list[int]:
        """The most likely states (Viterbi); of equal ones the first."""
        score, back = self.start + self.emits[:, seen[0]], []
        for symbol in seen[1:]:
            reached = score[:, None] + self.moves
            back.append(reached.argmax(axis=0))
            score = reached.max(axis=0) + self.emits[:, symbol]
        path = [int(score.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def train(labelled: DataFrame, lines_col: str = "lines", roles_col: str = "roles",
          opens_col: str = "opens") -> RoleModel:
    """Count states and symbols in transcripts whose lines have known roles.

    Each row holds a transcript's lines, and for each line its role and
    whether it opens a turn. Lines without a known role are not counted; rows
    with a null in place of a line or of all roles are left out.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((STATES, 1 + STATES + SYMBOLS))
        for batch in batches:
            for lines, roles, opens in zip(*(c.to_pylist() for c in batch.columns)):
                if not lines or None in lines or not roles:
                    continue
                known = np.array([r in ROLES for r in roles])
                states = np.array([2 * ROLES.index(r) + (not o) if k else 0
                                   for r, o, k in zip(roles, opens, known)])
                total[states[0], 0] += known[0]
                both = known[:-1] & known[1:]
                np.add.at(total, (states[:-1][both], 1 + states[1:][both]), 1)
                np.add.at(total, (states[known], 1 + STATES + symbols(lines)[known]), 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(total.size)), pa.array(total.ravel())], ["cell", "n"])

    rows = (labelled.select(lines_col, roles_col, opens_col).mapInArrow(run, "cell long, n double")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect())
    total = np.full((STATES, 1 + STATES + SYMBOLS), 0.1)
    for row in rows:
        total.flat[row.cell] += row.n
    start, moves, emits = total[:, 0], total[:, 1:1 + STATES], total[:, 1 + STATES:]
    return RoleModel(np.log(start / start.sum()), np.log(moves / moves.sum(axis=1, keepdims=True)),
                     np.log(emits / emits.sum(axis=1, keepdims=True)))


def turns(text: str, model: RoleModel) -> tuple[list[dict[str, str]], list[str]]:
    """The turns of a transcript, and the role of each of its lines."""
    lines = text.split("\n")
    states = model.states(symbols(lines))
    found: list[tuple[str, list[str]]] = []
    for line, state in zip(lines, states):
        role = ROLES[state // 2]
        if not found or state % 2 == 0 or found[-1][0] != role:
            found.append((role, [marker(line)[1]]))
        else:
            found[-1][1].append(line)
    whole = [{"role": role, "text": "\n".join(part).strip()} for role, part in found]
    return [turn for turn in whole if turn["text"]], [ROLES[s // 2] for s in states]


def render(found: list[dict[str, str]]) -> str:
    """The canonical form: each turn between a role line and an end mark."""
    return "".join(f"<|{turn['role']}|>\n{turn['text']}\n<|end|>\n" for turn in found)


def format_transcripts(transcripts: DataFrame, model: RoleModel, id_col: str = "conv_id",
                       text_col: str = "text") -> DataFrame:
    """Parse whole transcripts and render them in the canonical form.

    Returns the id, ``turns`` (role and text), ``line_roles`` and ``rendered``,
    one row per input row. A null or blank transcript has no turns and renders
    as the empty text.
    """
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    id_type = transcripts.schema[id_col].dataType.simpleString()
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [turns(text, shared.value) if text and text.strip() else ([], [])
                     for text in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([f[0] for f in found], pa.list_(turn)),
                 pa.array([f[1] for f in found], pa.list_(pa.string())),
                 pa.array([render(f[0]) for f in found], pa.string())],
                [id_col, "turns", "line_roles", "rendered"])

    return transcripts.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {id_type}, turns array<struct<role: string, text: string>>, "
             "line_roles array<string>, rendered string")
