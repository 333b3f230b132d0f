"""Find faults in conversations and the cheapest edits that restore a legal order of turns.

A legal conversation may open with a system turn and then alternates between user and
assistant, ending with the assistant. Each turn is kept, given another role or deleted, and
turns without text may be inserted.

Only a turn's role and fault matter to the edits, so a conversation is a short sequence of
symbols, and many conversations share parts of it. Re-Pair replaces frequent pairs of symbols
by rules; each rule has one min-plus matrix of the cheapest edits between any two states of the
legal order, made once from the matrices of its two parts. The edits themselves are ropes,
which share their parts too.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "KRDI"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: A turn's code is four times its role's place here (3 for any other role) plus its fault.
ROLES = "sua"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
_SPACE = " \t\n\v\f\r"

# States of the legal order, by what came last.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_EMPTY: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_KEPT = {"s": {_EMPTY: _SYSTEM}, "u": {_EMPTY: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_PRIME, _BASE = (1 << 61) - 1, 1_000_003


class Rope:
    """An immutable string that shares its parts; equal strings have equal size and hash."""

    __slots__ = ("size", "hash", "power", "left", "right")

    def __init__(self, left: Rope | str, right: Rope | None = None):
        self.left, self.right = left, right
        if right is None:
            self.size, self.hash, self.power = 1, ord(left), _BASE
        else:
            self.size = left.size + right.size
            self.hash = (left.hash * right.power + right.hash) % _PRIME
            self.power = left.power * right.power % _PRIME

    def __str__(self) -> str:
        letters, left = [], [self]
        while left:
            rope = left.pop()
            if rope.right is None:
                letters.append(rope.left)
            else:
                left += (rope.right, rope.left)
        return "".join(letters)


def comes_first(a: list[Rope], b: list[Rope]) -> bool:
    """Whether the string of the ropes ``a`` is smaller than that of ``b``; equal parts are skipped whole."""
    a, b = a[::-1], b[::-1]
    while a and b:
        x, y = a.pop(), b.pop()
        if x.size == y.size and x.hash == y.hash:
            continue
        if x.size == y.size == 1:
            return x.left < y.left
        if x.size >= y.size:
            a += (x.right, x.left)
            b.append(y)
        else:
            b += (y.right, y.left)
            a.append(x)
    return not a and bool(b)


#: For each state before: the states after, each with the least cost and the least string of edits at that cost.
Matrix = list[dict[int, tuple[int, Rope]]]


@cache
def turn_matrix(code: int) -> Matrix:
    """Edits of one turn, with the turns that may be inserted before it."""
    role, fault = divmod(code, 4)
    kept = _KEPT.get(ROLES[role : role + 1], {}) if fault in (SOUND, TRUNCATED) else {}
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    matrix: Matrix = []
    for start in range(4):
        found: dict[int, tuple[int, str]] = {}
        state = start
        for inserted in range(3):
            options = [(state, DELETE_COST, DELETE)]
            if state in kept:
                options.append((kept[state], extra, KEEP))
            if fault in (SOUND, TRUNCATED):
                options.append((_NEXT[state], REROLE_COST + extra, REROLE))
            for after, cost, edit in options:
                choice = (cost + INSERT_COST * inserted, INSERT * inserted + edit)
                found[after] = min(choice, found.get(after, choice))
            state = _NEXT[state]
        matrix.append({after: (cost, reduce(Rope, map(Rope, edits))) for after, (cost, edits) in found.items()})
    return matrix


def _follow(paths: dict[int, tuple[int, Rope | None]], matrix: Matrix) -> dict[int, tuple[int, Rope]]:
    best: dict[int, tuple[int, list[Rope]]] = {}
    for between, (cost, edits) in paths.items():
        for after, (more, then) in matrix[between].items():
            choice = (cost + more, [edits, then] if edits else [then])
            old = best.get(after)
            if old is None or choice[0] < old[0] or choice[0] == old[0] and comes_first(choice[1], old[1]):
                best[after] = choice
    return {after: (cost, reduce(Rope, edits)) for after, (cost, edits) in best.items()}


def product(a: Matrix, b: Matrix) -> Matrix:
    """The cheapest edits of two stretches, one after the other."""
    return [_follow(row, b) for row in a]


def cheapest_edits(matrices: Iterable[Matrix]) -> tuple[int, str]:
    """The least cost of a whole conversation, and the smallest string of edits at that cost."""
    paths: dict[int, tuple[int, Rope | None]] = {_EMPTY: (0, None)}
    for matrix in matrices:
        paths = _follow(paths, matrix)
    missing = {_EMPTY: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}
    return min((cost + INSERT_COST * missing[state], str(edits or "") + INSERT * missing[state]) for state, (cost, edits) in paths.items())


def re_pair(sequences: list[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Replace frequent pairs of neighbours by new symbols, numbered from ``symbols`` on.

    Returns each rule's pair, in order, and the shortened sequences. It ends when the most
    frequent pair is too rare to be worth a rule.
    """
    line = np.concatenate([x for s in sequences for x in (s.astype(np.int64), [-1])] or [np.zeros(0, np.int64)])
    rules: list[tuple[int, int]] = []
    while line.size > 1:
        count = symbols + len(rules)
        pairs = np.where((line[:-1] >= 0) & (line[1:] >= 0), line[:-1] * count + line[1:], count * count)
        counts = np.bincount(pairs, minlength=count * count + 1)[:-1]
        best = int(counts.argmax())
        if counts[best] < 8 + line.size // 4096:
            break
        at = np.flatnonzero(pairs == best)
        if best // count == best % count:  # in a run of equal symbols, pairs must not overlap
            start = np.concatenate([[True], np.diff(at) > 1])
            at = at[(at - at[start][np.cumsum(start) - 1]) % 2 == 0]
        line[at] = count
        line = np.delete(line, at + 1)
        rules.append(divmod(best, count))
    ends = np.flatnonzero(line < 0)
    return rules, [line[a:b] for a, b in zip([0, *(ends[:-1] + 1)], ends)]


def diagnose(conversations: list[bytes]) -> list[tuple[int, int, int, int, int, str]]:
    """Blank, duplicate, truncated and illegal turns, and cost and edits, of conversations given as turn codes."""
    codes = [np.frombuffer(c, np.uint8) for c in conversations]
    rules, short = re_pair([np.where((c % 4 == BLANK) | (c % 4 == DUPLICATE), BLANK, c) for c in codes], 16)
    matrices = [turn_matrix(code) for code in range(16)]
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    legal = np.zeros((4, 4), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True
    out = []
    for own, rest in zip(codes, short):
        faults = np.bincount(own % 4, minlength=4).tolist()
        illegal = int((~legal[own[:-1] // 4, own[1:] // 4]).sum())
        out.append((*faults[1:], illegal, *cheapest_edits(matrices[k] for k in rest.tolist())))
    return out


def repaired_lines(edits: str, turns: Iterator[tuple[str, str]]) -> Iterator[str]:
    """Apply edits to the turns of a conversation, given as role and text."""
    last = ""
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit != DELETE:
            if edit != KEEP:
                role = "assistant" if last == "u" else "user"
            last = role[:1]
            yield f"{role}:{text}"


_FOUND = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_FOUND_TYPES = [pa.int64()] * 6 + [pa.string()]
_FOUND_NAMES = [f.split()[0] for f in _FOUND.split(", ")]


def _diagnosed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns: conversation, turn number, code; sorted by conversation and place. No code: just report it."""
    known: dict[bytes, tuple] = {b"": (0, 0, 0, 0, 0, "")}

    def flush(held: list[tuple[int | None, int, bytes]]) -> pa.RecordBatch:
        if len(known) > 200_000:
            known.clear()
        new = list({codes for _, _, codes in held} - known.keys())
        known.update(zip(new, diagnose(new)))
        columns = zip(*((key, gaps, *known[codes]) for key, gaps, codes in held))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.int64(), *_FOUND_TYPES])], names=["id", *_FOUND_NAMES])

    held, size = [], 0
    key, codes, first, last, distinct = None, None, None, None, 0
    for batch in batches:
        ids, at = batch.column(0).to_pylist(), 0
        turns, code = batch.column(1), batch.column(2)
        for own, run in groupby(ids):
            n = sum(1 for _ in run)
            if codes is None or own != key:
                if codes is not None:
                    held.append((key, last - first + 1 - distinct if distinct else 0, bytes(codes)))
                    size += len(codes) + 16
                    if size > 1 << 20:
                        yield flush(held)
                        held, size = [], 0
                key, codes, first, last, distinct = own, bytearray(), None, None, 0
            codes += code.slice(at, n).drop_null().to_numpy(zero_copy_only=False).astype(np.uint8).tobytes()
            numbers = turns.slice(at, n).drop_null().to_numpy()
            if numbers.size:
                distinct += int((numbers[1:] != numbers[:-1]).sum()) + (last is None or int(numbers[0]) != last)
                first, last = int(numbers[0]) if first is None else first, int(numbers[-1])
            at += n
    if codes is not None:
        held.append((key, last - first + 1 - distinct if distinct else 0, bytes(codes)))
        yield flush(held)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Columns: conversation, role, text and what was found; each conversation's findings stand before its turns."""
    names, held = ["id", *_FOUND_NAMES, "repaired_sha256"], []
    types = [pa.int64(), *_FOUND_TYPES, pa.string()]
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, own in groupby(rows, key=lambda row: row[0]):
        found = next(own)[3:]
        digest, between = hashlib.sha256(), b""
        for line in repaired_lines(found[-1], (row[1:3] for row in own)):
            digest.update(between + line.encode())
            between = b"\n"
        held.append((key, *found, digest.hexdigest()))
        if len(held) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)


def repair_conversations(
    turns: DataFrame, ids: DataFrame | None = None, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Diagnose every conversation and hash its cheapest repair.

    Returns per conversation: ``id``, ``gaps`` (numbers missing between its first and last
    turn), ``blank``, ``duplicate`` and ``truncated`` turns (the first fault of each), ``illegal``
    neighbours, the repair's ``cost``, its edits ``audit`` and ``repaired_sha256`` of the repaired
    ``role:text`` lines. ``ids`` may list conversations to report even if they have no turn left.

    Turns are taken by number, those without one first, equal ones by role and text. A null
    role or text is empty; rows without a conversation id form one conversation. A conversation
    of any length passes through its task as a stream; only a byte and an edit per turn are held.
    """
    text, role = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.coalesce(F.col(role_col).cast("string"), F.lit(""))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.md5("text")))
    end = F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1)
    initial = F.position(F.substring("role", 1, 1), F.lit(ROLES))
    kind = F.when((initial == 0) | (F.col("role") == ""), 3).otherwise(initial - 1)
    again = F.row_number().over(Window.partitionBy("id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    marks = rows.select("id", "turn", "role", "digest", kind.alias("kind"), end.alias("end")).withColumn("again", again)
    fault = F.when(F.col("end") == "", BLANK).when(F.col("again"), DUPLICATE).when(~F.col("end").isin(*".!?"), TRUNCATED).otherwise(SOUND)
    marks = marks.withColumn("code", (F.col("kind") * 4 + fault).cast("int"))
    if ids is not None:
        marks = marks.unionByName(ids.select(F.col(id_col).cast("long").alias("id")).distinct(), allowMissingColumns=True)
    order = [F.asc_nulls_first(c) for c in ("id", "turn", "role", "digest", "again")]
    found = marks.repartition("id").sortWithinPartitions(*order).select("id", "turn", "code").mapInArrow(_diagnosed, f"id long, {_FOUND}")
    both = found.withColumn("header", F.lit(0)).unionByName(rows.withColumn("header", F.lit(1)), allowMissingColumns=True)
    both = both.repartition("id").sortWithinPartitions(*(F.asc_nulls_first(c) for c in ("id", "header", "turn", "role", "digest")))
    return both.select("id", "role", "text", *_FOUND_NAMES).mapInArrow(_hashed, f"id long, {_FOUND}, repaired_sha256 string")
