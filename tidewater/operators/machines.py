"""State machines over each key's rows, run in parallel along the order of the rows.

A machine has a few numbered states. Each row carries a table of moves: for every state, the state
that follows it. Tables compose: what a thousand rows do to each state is again one table. So
every task runs its range of rows from each possible state, the few tables of keys that go on in
the next range give the state that each range starts from, and a second pass fills in the rows.
A key with most of the rows is spread over many tasks, and a task holds one batch at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.scan import BUCKET, range_buckets
from tidewater.operators.udfs import ship_by_value

ship_by_value(__name__)

_MOVES, _NAME = "_moves", "_machine_key"


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[str, list[list[int]]]]:
    """Neighbouring rows of one key: its name and their moves."""
    names, moves = batch[_NAME].to_pylist(), batch[_MOVES].to_pylist()
    start = 0
    for at in range(1, len(names) + 1):
        if at == len(names) or names[at] != names[start]:
            yield names[start], moves[start:at]
            start = at


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What a range of rows does to its first and its last key: state and number of changes from each state."""
    kept: list[tuple] = []
    bucket = None
    for batch in batches:
        if not batch.num_rows:
            continue
        bucket = batch[BUCKET][0].as_py()
        for name, moves in _runs(batch):
            if not kept or kept[-1][0] != name:
                kept = [*kept[:1], (name, [(s, 0) for s in range(len(moves[0]))])]
            ends = []
            for state, changes in kept[-1][1]:
                for move in moves:
                    changes += move[state] != state
                    state = move[state]
                ends.append((state, changes))
            kept[-1] = (name, ends)
    if kept:
        states, changes = ([[e[i] for e in ends] for _, ends in kept] for i in (0, 1))
        names = [name for name, _ in kept]
        yield pa.record_batch(
            {
                "bucket": pa.array([bucket] * len(kept), pa.int32()),
                "name": pa.array(names, pa.string()),
                "states": pa.array(states, pa.list_(pa.int32())),
                "changes": pa.array(changes, pa.list_(pa.int64())),
            }
        )


def run_machine(df: DataFrame, keys: Sequence[str], order: Sequence[str], moves: Column, start: int = 0, buckets: int | None = None) -> DataFrame:
    """Add each row's ``state`` after it, whether it ``changed`` the state, and the changes so far (``turn``).

    ``moves`` is an array of integers: the next state for every state, each at its place. A key
    starts in state ``start``. ``order`` must be unique within a key; a null key is a key.
    """
    named = df.withColumns({_NAME: F.to_json(F.struct(*keys)), _MOVES: moves.cast("array<int>")})
    ranged = range_buckets(named, order, keys, buckets).sortWithinPartitions(*keys, *order)
    # Two rows for each range at most.
    found = ranged.select(BUCKET, _NAME, _MOVES).mapInArrow(_ends, "bucket int, name string, states array<int>, changes array<bigint>")
    carried, starts = {}, {}
    for r in sorted(found.collect(), key=lambda r: r.bucket):
        state, turn = carried.get(r.name, (start, 0))
        starts.setdefault(r.bucket, (r.name, state, turn))
        carried = {r.name: (r.states[state], turn + r.changes[state])}

    names = [c for c in ranged.columns if c not in (BUCKET, _NAME, _MOVES)]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            if not batch.num_rows:
                continue
            own = own or starts[batch[BUCKET][0].as_py()]
            name, state, turn = own
            states, changed, turns = [], [], []
            for key, moves in _runs(batch):
                if key != name:
                    name, state, turn = key, start, 0
                for move in moves:
                    changed.append(move[state] != state)
                    state = move[state]
                    turn += changed[-1]
                    states.append(state)
                    turns.append(turn)
            own = name, state, turn
            added = [pa.array(states, pa.int32()), pa.array(changed, pa.bool_()), pa.array(turns, pa.int64())]
            yield pa.record_batch([*(batch[c] for c in names), *added], [*names, "state", "changed", "turn"])

    schema = T.StructType([ranged.schema[c] for c in names]).add("state", "integer").add("changed", "boolean").add("turn", "long")
    return ranged.mapInArrow(fill, schema)
