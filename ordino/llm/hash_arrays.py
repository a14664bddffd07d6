"""Sorted arrays of 64-bit keys with columns of values, mapped into memory by tasks.

A store is a folder of plain array files in the shared checkpoint directory. Tasks write
the parts, each holding one range of keys, under names of their own; only parts whose rows
Spark has committed belong to the store, so a repeated or lost task does no harm. Tasks on any
machine map the files where the folder is a mounted path, else a copy of them.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Iterator

import numpy as np
import zstandard
from pyarrow import fs


def _local(url: str) -> str | None:
    """The path behind ``url`` if it has one on this machine."""
    return None if re.match(r"(?!file:)[A-Za-z][\w+.-]*:", url) else re.sub(r"^file:/*", "/", url)


def write_array(folder: str, values: np.ndarray) -> str:
    """Write one new file and return its location."""
    url = f"{folder}/{uuid.uuid4().hex}"
    path = _local(url)
    if path:
        os.makedirs(os.path.dirname(path), exist_ok=True)
        values.tofile(path)
    else:
        system, path = fs.FileSystem.from_uri(url)
        system.create_dir(os.path.dirname(path))
        with system.open_output_stream(path) as out:
            out.write(np.ascontiguousarray(values))
    return url


def map_array(url: str, dtype: str) -> np.ndarray:
    path = _local(url)
    if path is None:
        path = os.path.join(tempfile.gettempdir(), os.path.basename(url))
        if not os.path.exists(path):
            system, source = fs.FileSystem.from_uri(url)
            part = f"{path}-{uuid.uuid4().hex}"
            fs.copy_files(source, part, source_filesystem=system, destination_filesystem=fs.LocalFileSystem())
            os.replace(part, path)
    return np.memmap(path, dtype, "r") if os.path.getsize(path) else np.empty(0, dtype)


class HashArrays:
    """Parts in ascending order of their keys; a key's position counts all parts before.

    A part has its number of keys ``n``, its ``first_key``, the file of each column, and in ``base``
    what is to be added to a column's values.
    """

    def __init__(self, parts: list[dict], columns: dict[str, str]):
        self.parts, self.columns = [p for p in parts if p["n"]], columns
        self.first_keys = np.array([p["first_key"] for p in self.parts], np.int64)
        self.starts = np.cumsum([0, *(p["n"] for p in self.parts)])
        self.mapped: dict[tuple[int, str], np.ndarray] = {}

    def __getstate__(self):
        return self.__dict__ | {"mapped": {}}

    def __len__(self) -> int:
        return int(self.starts[-1])

    def _map(self, part: int, column: str) -> np.ndarray:
        if (part, column) not in self.mapped:
            self.mapped[part, column] = map_array(self.parts[part][column], self.columns[column])
        return self.mapped[part, column]

    @staticmethod
    def _runs(part_of: np.ndarray) -> Iterator[tuple[int, slice]]:
        cuts = [0, *(np.flatnonzero(np.diff(part_of)) + 1).tolist(), len(part_of)]
        return ((int(part_of[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:]) if b > a)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Positions of ascending ``keys``, -1 where missing."""
        found = np.full(len(keys), -1, np.int64)
        for part, run in self._runs(np.searchsorted(self.first_keys, keys, "right") - 1):
            if part >= 0:
                stored, wanted = self._map(part, "key"), keys[run]
                at = np.searchsorted(stored, wanted)
                at[at == len(stored)] = 0
                found[run] = np.where(stored[at] == wanted, at + self.starts[part], -1)
        return found

    def take(self, column: str, positions: np.ndarray) -> np.ndarray:
        """Values at ascending ``positions``."""
        values = np.empty(len(positions), self.columns[column])
        for part, run in self._runs(np.searchsorted(self.starts, positions, "right") - 1):
            values[run] = self._map(part, column)[positions[run] - self.starts[part]] + self.parts[part]["base"].get(column, 0)
        return values


def pack(values: np.ndarray) -> bytes:
    """Compressed byte planes of ``values``."""
    return zstandard.ZstdCompressor(level=1).compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes())


def unpack(data: bytes, dtype: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8)
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(planes.reshape(size, -1).T).view(dtype).ravel()


def total_by_key(keys: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in ascending order and their summed counts (one for each key by default)."""
    if counts is None:
        keys = np.sort(keys)
    else:
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]]))
    if counts is None:
        return keys[first], np.diff(first, append=len(keys))
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts
