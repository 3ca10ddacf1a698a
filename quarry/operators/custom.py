"""Escape hatches for logic that Column expressions cannot state.

Python runs only inside these operators, always on Arrow batches, and always
streaming: no operator here holds more than one batch plus a fixed-size state
per key or shard, so a shard or key of any size fits in a task's memory.
"""

from __future__ import annotations

import subprocess
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType


def apply_function(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a vectorized per-row function (Series in, Series out) as a Column function."""
    return F.pandas_udf(fn, returnType=return_type)


def map_partitions(
    df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterable[pd.DataFrame]], schema: str
) -> DataFrame:
    """Run ``fn`` over each physical partition as an iterator of pandas batches."""
    return df.mapInPandas(fn, schema)


class ShardFold(Protocol):
    """A per-shard function in streaming form: it sees every row of its shard,
    one batch at a time, and emits rows once the shard ends.  It may also
    define ``drain(state) -> pd.DataFrame | None`` to emit rows as it goes, so
    that its output never has to wait, in memory, for the end of the shard."""

    def start(self, shard: Any) -> Any: ...

    def add(self, state: Any, batch: pd.DataFrame) -> Any: ...

    def finish(self, shard: Any, state: Any) -> pd.DataFrame: ...


def _runs(batches: Iterable[pd.DataFrame], col: str) -> Iterator[tuple[Any, pd.DataFrame]]:
    """Split batches that are sorted on ``col`` into (value, piece) runs."""
    for b in batches:
        if len(b) == 0:
            continue
        values = b[col]
        prev = values.shift()
        same = values.eq(prev) | (values.isna() & prev.isna())
        same.iloc[0] = False
        change = (~same).to_numpy()
        starts = [int(i) for i in np.flatnonzero(change)] + [len(b)]
        for s, e in zip(starts[:-1], starts[1:]):
            yield values.iat[s], b.iloc[s:e]


def _non_empty(frame: pd.DataFrame | None) -> Iterator[pd.DataFrame]:
    if frame is not None and len(frame):
        yield frame


def _same_key(a: Any, b: Any) -> bool:
    if pd.isna(a) or pd.isna(b):
        return bool(pd.isna(a) and pd.isna(b))
    return bool(a == b)


def map_shards(
    df: DataFrame,
    shard: Column | str,
    fn: ShardFold,
    schema: str,
    order_by: Sequence[Column | str] = (),
    shard_col: str = "_q_shard",
) -> DataFrame:
    """Run ``fn`` once per shard with the shard number and all its rows, in
    ``order_by`` order, however many rows the shard has.

    Rows are hash-placed by shard and sorted within partitions, so a shard's
    rows arrive as one contiguous run of batches.
    """
    s = F.col(shard) if isinstance(shard, str) else shard
    tagged = df.withColumn(shard_col, s)
    order = [F.col(shard_col)] + [F.col(o) if isinstance(o, str) else o for o in order_by]
    placed = tagged.repartition(shard_col).sortWithinPartitions(*order)

    drain = getattr(fn, "drain", None)

    def per_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # empty frames are never yielded: their columns carry no types
        current, state = None, None
        started = False
        for key, piece in _runs(batches, shard_col):
            if not started or not _same_key(key, current):
                if started:
                    yield from _non_empty(fn.finish(current, state))
                current, state, started = key, fn.start(key), True
            state = fn.add(state, piece.drop(columns=[shard_col]))
            if drain is not None:
                yield from _non_empty(drain(state))
        if started:
            yield from _non_empty(fn.finish(current, state))

    return placed.mapInPandas(per_partition, schema)


def fold_shards(df: DataFrame, shard: Column | str, fn: Any, schema: str) -> DataFrame:
    """Like ``map_shards`` for functions whose states can be merged and that do not
    depend on row order: ``fn`` also has ``merge(state, other)``.

    Every partition folds its rows into one state per shard, and only these
    states are shuffled, so the work follows the data and not the shard count.
    """
    s = F.col(shard) if isinstance(shard, str) else shard

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for b in batches:
            for key, rows in b.groupby("_q_shard", dropna=False, sort=False):
                key = None if pd.isna(key) else key
                states[key] = fn.add(states[key] if key in states else fn.start(key), rows.drop(columns=["_q_shard"]))
        if states:
            yield pd.DataFrame({"_q_state": [cloudpickle.dumps(item) for item in states.items()], "_q_key": [str(k) for k in states]})

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict = {}
        for b in batches:
            for key, state in map(cloudpickle.loads, b["_q_state"]):
                states[key] = fn.merge(states[key], state) if key in states else state
        for key, state in states.items():
            yield from _non_empty(fn.finish(key, state))

    folded = df.withColumn("_q_shard", s).mapInPandas(partial, "_q_state binary, _q_key string")
    return folded.repartition("_q_key").mapInPandas(final, schema)


def convert_by_command(df: DataFrame, value: str, command: Sequence[str], out: str = "answer") -> DataFrame:
    """Add what an external program prints for each row's text.

    The program reads one line per row and must print one line for each.  It runs
    on the executors, once for every batch of rows, so runs follow the data.  A
    non-zero exit status or a wrong number of lines fails the job.  A null text
    counts as empty.
    """
    schema = StructType([*df.schema.fields, StructField(out, StringType())])

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [(x or "").encode() + b"\n" for x in batch[value].to_pylist()]
            printed = subprocess.run(list(command), input=b"".join(lines), stdout=subprocess.PIPE, check=True).stdout
            answers = printed.removesuffix(b"\n").split(b"\n") if printed else []
            if len(answers) != len(lines):
                raise RuntimeError(f"{command[0]} read {len(lines)} lines and printed {len(answers)}")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([a.decode() for a in answers], pa.string())], [*batch.schema.names, out])

    return df.mapInArrow(convert, schema)


class _Piped:
    """One external process fed through stdin while stdout is drained by a thread.

    Complete output lines can be taken at any time, so a command that prints a
    lot never has its whole output held in memory."""

    def __init__(self, command: Sequence[str]):
        self.proc = subprocess.Popen(list(command), stdin=subprocess.PIPE, stdout=subprocess.PIPE)
        self.chunks: list[bytes] = []
        self.lock = threading.Lock()
        self.partial = b""
        self.reader = threading.Thread(target=self._drain, daemon=True)
        self.reader.start()
        self.open = True

    def _drain(self) -> None:
        assert self.proc.stdout is not None
        for chunk in iter(lambda: self.proc.stdout.read(65536), b""):
            with self.lock:
                self.chunks.append(chunk)

    def feed(self, lines: Iterable[str]) -> None:
        if not self.open:
            return
        data = "".join(f"{line}\n" for line in lines).encode("utf-8")
        try:
            assert self.proc.stdin is not None
            self.proc.stdin.write(data)
        except BrokenPipeError:
            self.open = False

    def take_lines(self, final: bool = False) -> list[str]:
        """Complete lines printed so far (all remaining output when ``final``)."""
        with self.lock:
            data, self.chunks = self.partial + b"".join(self.chunks), []
        pieces = data.split(b"\n")
        self.partial = b"" if final else pieces.pop()
        if final and pieces and pieces[-1] == b"":
            pieces.pop()
        return [p.decode("utf-8") for p in pieces]

    def close(self, command: Sequence[str]) -> list[str]:
        try:
            assert self.proc.stdin is not None
            self.proc.stdin.close()
        except BrokenPipeError:
            pass
        code = self.proc.wait()
        self.reader.join()
        if code != 0:
            raise RuntimeError(f"command {list(command)} exited with status {code}")
        return self.take_lines(final=True)


def pipe_shards(
    df: DataFrame,
    shard: Column | str,
    value: str,
    command: Sequence[str],
    order_by: Sequence[Column | str] = (),
    shard_type: str = "int",
) -> DataFrame:
    """Stream each shard's ``value`` lines (each followed by a line feed) through
    ``command`` on the executors, once per shard, and return what it prints as
    (shard, value) rows.  A non-zero exit status fails the task, hence the job.

    Output is split at line feeds only, so a carriage return inside a line
    survives the round trip.
    """
    cmd = list(command)

    class Pipe:
        def start(self, shard_value):
            return (shard_value, _Piped(cmd))

        def add(self, state, batch):
            state[1].feed(batch[value].tolist())
            return state

        def drain(self, state):
            lines = state[1].take_lines()
            return pd.DataFrame({"shard": [state[0]] * len(lines), "value": lines}) if lines else None

        def finish(self, shard_value, state):
            lines = state[1].close(cmd)
            return pd.DataFrame({"shard": [shard_value] * len(lines), "value": lines})

    s = F.col(shard) if isinstance(shard, str) else shard
    order_names = [o for o in order_by if isinstance(o, str)]
    needed = list(dict.fromkeys([value, *order_names]))
    source = df.select(s.alias("_q_s"), *needed)
    return map_shards(source, "_q_s", Pipe(), f"shard {shard_type}, value string", order_by=order_by)


def apply_table_function(
    df: DataFrame, table_function: Any, argument: str, keep: Sequence[str], out_columns: Sequence[str]
) -> DataFrame:
    """Join each row laterally with the rows a user table function yields for
    ``argument``; ``keep`` columns of the input are repeated on every output row.

    Rows are handed to the function in Arrow batches where it runs; a row for
    which it yields nothing gives no output row."""
    rows = df.lateralJoin(table_function(F.col(argument).outer()))
    return rows.select(*keep, *out_columns)


class Aggregator(Protocol):
    """A user aggregate in vectorized form.

    ``update`` turns a batch of rows into one state row per key (the seed folded
    with that key's rows); ``merge`` combines state rows that share a key.  Both
    take and return pandas frames with the key column and ``state_fields``.
    """

    state_fields: Sequence[str]

    def update(self, batch: pd.DataFrame, key: str) -> pd.DataFrame: ...

    def merge(self, states: pd.DataFrame, key: str) -> pd.DataFrame: ...


def apply_aggregator(df: DataFrame, key: str, aggregator: Aggregator, schema: str) -> DataFrame:
    """Aggregate per key with a user aggregator, combining on the map side.

    Each batch is folded into one state per key before the shuffle, so a hot key
    sends one state per batch, never raw rows.  States then arrive sorted by key
    and are merged run by run; only the last key of a batch, which may go on in
    the next, is carried over.  ``schema`` names the key and the state fields, in
    that order.
    """
    names = [key, *aggregator.state_fields]

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield from _non_empty(aggregator.update(b, key)[names] if len(b) else None)

    def final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for b in batches:
            if len(b):
                merged = aggregator.merge(b if last is None else pd.concat([last, b], ignore_index=True), key)[names]
                at_end = merged[key].map(lambda k, end=b[key].iloc[-1]: _same_key(k, end)).astype(bool)
                yield from _non_empty(merged[~at_end])
                last = merged[at_end]
        yield from _non_empty(last)

    return df.mapInPandas(partial, schema).repartition(key).sortWithinPartitions(key).mapInPandas(final, schema)
