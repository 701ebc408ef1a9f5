"""An external-memory priority queue for tasks that pass messages forward during a sorted scan."""

import heapq
from collections.abc import Iterator
from itertools import batched
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem

Entry = tuple[int, ...]

_ENTRIES_PER_READ = 1_024


class SpillingQueue:
    """A min-priority queue of 64-bit integer tuples with bounded memory.

    Whenever `capacity` entries are in memory, they are spilled to `folder` as a sorted run and read
    back in batches. `folder` is a URI that PyArrow can open and is not accessed until the first
    spill. Each run has a unique file name, so duplicate task attempts are safe.
    """

    def __init__(self, folder: str, capacity: int):
        self._folder = folder.replace("s3a://", "s3://", 1)
        self._capacity = capacity
        self._fresh: list[Entry] = []
        self._runs: list[tuple[Entry, int, Iterator[Entry]]] = []
        self.spills = 0

    def push(self, entry: Entry) -> None:
        """Add an entry, spilling if the in-memory heap is full."""
        heapq.heappush(self._fresh, entry)
        if len(self._fresh) >= self._capacity:
            self.spills += 1
            self._advance(self.spills, self._write_run(sorted(self._fresh)))
            self._fresh = []

    def pop_below(self, upper_bound: Entry) -> Iterator[Entry]:
        """Remove and yield the entries less than `upper_bound`, in ascending order."""
        while True:
            in_memory_min = self._fresh[0] if self._fresh else upper_bound
            if self._runs and self._runs[0][0] < min(in_memory_min, upper_bound):
                entry, run_id, run = heapq.heappop(self._runs)
                self._advance(run_id, run)
                yield entry
            elif in_memory_min < upper_bound:
                yield heapq.heappop(self._fresh)
            else:
                return

    def _advance(self, run_id: int, run: Iterator[Entry]) -> None:
        if (head := next(run, None)) is not None:
            heapq.heappush(self._runs, (head, run_id, run))

    def _write_run(self, entries: list[Entry]) -> Iterator[Entry]:
        fs, path = FileSystem.from_uri(f"{self._folder}/run-{uuid4().hex}.arrow")
        schema = pa.schema({"entry": pa.list_(pa.int64())})
        with fs.open_output_stream(path) as file, pa.ipc.new_stream(
            file, schema
        ) as writer:
            for batch in batched(entries, _ENTRIES_PER_READ):
                writer.write_batch(pa.record_batch([list(batch)], schema=schema))
        return _read_run(fs, path)


def _read_run(fs: FileSystem, path: str) -> Iterator[Entry]:
    with fs.open_input_stream(path) as file:
        for batch in pa.ipc.open_stream(file):
            yield from map(tuple, batch["entry"].to_pylist())
