"""Running user code over records: mappers, group reducers and external commands.

These are the only operators that evaluate Python per record. They exist
for logic that Spark's built-in expressions cannot state; everything else in
the library stays in generated JVM code.

* :func:`map_records` - a record gives zero or more records; ``init`` runs
  once per task before the first record and ``final`` once after the last
  (in-mapper combining, resource setup, flushing).
* :func:`reduce_groups` - a key and an iterator over its values (optionally
  sorted) give zero or more records. Groups are streamed from sorted
  partitions, so a reducer sees its values one at a time and never needs a
  whole group in memory.
* :func:`pipe_records` - each partition passes through an external command
  as newline-separated text, one process per task.
"""

from __future__ import annotations

import queue
import shlex
import subprocess
import threading
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import islice
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ordino.operators.keys import SortKey, sort_columns

_BATCH = 4096


def _in_batches(rows: Iterable[Sequence], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Output tuples as Arrow batches; NULLs and large integers stay exact."""
    rows = iter(rows)
    while chunk := list(islice(rows, _BATCH)):
        columns = [pa.array(values, field.type) for values, field in zip(zip(*chunk), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(schema if isinstance(schema, StructType) else StructType.fromDDL(schema))


def map_records(
    df: DataFrame,
    fn: Callable[[dict, Any], Iterable[Sequence]],
    schema: str | StructType,
    init: Callable[[], Any] | None = None,
    final: Callable[[Any], Iterable[Sequence]] | None = None,
) -> DataFrame:
    """Apply ``fn(record, state)`` to each record; it yields output tuples.

    ``state = init()`` is created once per task; ``final(state)`` may yield
    more tuples after the task's last record.
    """
    arrow = _arrow_schema(schema)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        state = init() if init else None
        for batch in batches:
            for record in batch.to_pylist():
                yield from fn(record, state)
        if final:
            yield from final(state)

    return df.mapInArrow(lambda batches: _in_batches(results(batches), arrow), schema)


class _RowStream:
    """A peekable stream of records over a sequence of Arrow batches."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self._batches = batches
        self._rows: list[dict] = []
        self._i = 0

    def peek(self) -> dict | None:
        while self._i >= len(self._rows):
            try:
                self._rows = next(self._batches).to_pylist()
            except StopIteration:
                return None
            self._i = 0
        return self._rows[self._i]

    def take(self) -> dict:
        row = self.peek()
        self._i += 1
        return row


def reduce_groups(
    df: DataFrame,
    keys: Sequence[str],
    fn: Callable[[tuple, Iterator[dict]], Iterable[Sequence]],
    schema: str | StructType,
    order_by: Sequence[SortKey] = (),
) -> DataFrame:
    """Call ``fn(key, values)`` once per distinct key; it yields output tuples.

    Rows are hash-partitioned on ``keys`` and sorted by (keys, ``order_by``)
    inside each partition; ``values`` is a one-pass iterator over the group's
    records in that order. Values the reducer leaves unread are skipped.
    """
    arrow = _arrow_schema(schema)
    key_names = list(keys)

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        stream = _RowStream(batches)
        while (first := stream.peek()) is not None:
            key = tuple(first[k] for k in key_names)

            def values(key=key) -> Iterator[dict]:
                while (record := stream.peek()) is not None and tuple(record[k] for k in key_names) == key:
                    yield stream.take()

            group = values()
            yield from fn(key, group)
            for _ in group:
                pass

    arranged = df.repartition(*[F.col(k) for k in key_names]).sortWithinPartitions(
        *[F.col(k) for k in key_names], *sort_columns(order_by)
    )
    return arranged.mapInArrow(lambda batches: _in_batches(results(batches), arrow), schema)


def pipe_records(
    df: DataFrame, command: str | Sequence[str], line_col: str = "line", out_col: str = "line"
) -> DataFrame:
    """Pass each partition's lines through ``command``; each output line is a row.

    Lines are written as UTF-8 followed by a newline and output is split on
    newlines only, so tabs, carriage returns and empty lines pass unchanged.
    One process runs per task; a non-zero exit fails the task.
    """
    argv = shlex.split(command) if isinstance(command, str) else list(command)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = subprocess.Popen(argv, stdin=subprocess.PIPE, stdout=subprocess.PIPE)
        lines: queue.Queue = queue.Queue()

        def drain() -> None:
            chunk: list[str] = []
            for raw in proc.stdout:
                chunk.append(raw[:-1].decode("utf-8", "surrogateescape") if raw.endswith(b"\n") else raw.decode("utf-8", "surrogateescape"))
                if len(chunk) >= _BATCH:
                    lines.put(chunk)
                    chunk = []
            lines.put(chunk)
            lines.put(None)

        reader = threading.Thread(target=drain, daemon=True)
        reader.start()

        def ready() -> Iterator[pd.DataFrame]:
            while True:
                try:
                    chunk = lines.get_nowait()
                except queue.Empty:
                    return
                if chunk is None:
                    lines.put(None)
                    return
                if chunk:
                    yield pd.DataFrame({out_col: chunk})

        for pdf in batches:
            text = "".join(f"{s}\n" for s in pdf[line_col].astype(object).where(pdf[line_col].notna(), ""))
            proc.stdin.write(text.encode("utf-8", "surrogateescape"))
            yield from ready()
        proc.stdin.close()
        while True:
            chunk = lines.get()
            if chunk is None:
                break
            if chunk:
                yield pd.DataFrame({out_col: chunk})
        reader.join()
        code = proc.wait()
        if code != 0:
            raise RuntimeError(f"command {argv!r} exited with status {code}")

    return df.select(F.col(line_col)).mapInPandas(run, f"{out_col} string")
