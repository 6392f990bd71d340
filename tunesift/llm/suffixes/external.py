"""A sequence and a priority queue that spill to files when a task's memory budget is exceeded."""

from __future__ import annotations

import heapq
import uuid
import weakref
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyarrow.fs import FileSystem

from tunesift.llm.arrays import fast_argsort

WINDOW = 32

_NO_LIMIT = np.iinfo(np.int64).max
_BLOCKS_PER_BATCH = 64
_BLOCKS_PER_SECTION = 12


class StoredMatrix:
    """A handle to a matrix held in memory or in a spill file."""

    def __init__(self, matrix: np.ndarray, file: tuple[FileSystem, str] | None) -> None:
        self._matrix, self._file = (None, file) if file else (matrix, None)
        self._dtype = matrix.dtype
        self._height = len(matrix)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the columns in ``[start, stop)``."""
        if not self._file:
            return self._matrix[:, start:stop]
        file_system, path = self._file
        column_bytes = self._height * self._dtype.itemsize
        with file_system.open_input_file(path) as source:
            data = source.read_at((stop - start) * column_bytes, start * column_bytes)
        return np.frombuffer(data, self._dtype).reshape(-1, self._height).T


class SpillStore:
    """Keeps about ``memory_bytes`` of matrices in memory and spills the rest to a new directory.

    ``base_uri`` must be writable by PyArrow. The directory is deleted when the ``with`` block exits.
    """

    def __init__(self, base_uri: str, memory_bytes: int) -> None:
        self.batch_rows = max(_BLOCKS_PER_BATCH, memory_bytes // 1024)
        self.spilled_bytes = 0
        self._uri = f"{base_uri}-{uuid.uuid4().hex}"
        self._free = memory_bytes
        self._folder: tuple[FileSystem, str] | None = None

    def __enter__(self) -> SpillStore:
        return self

    def __exit__(self, *_exc_info) -> None:
        if self._folder:
            (file_system, path), self._folder = self._folder, None
            file_system.delete_dir(path)

    def put(self, matrix: np.ndarray) -> StoredMatrix:
        """Store a matrix until the returned handle is garbage collected."""
        if matrix.nbytes <= self._free:
            self._free -= matrix.nbytes
            stored = StoredMatrix(matrix, None)
            weakref.finalize(stored, self._release_memory, matrix.nbytes)
            return stored
        if not self._folder:
            self._folder = FileSystem.from_uri(self._uri)
            self._folder[0].create_dir(self._folder[1])
        file_system = self._folder[0]
        path = f"{self._folder[1]}/{self.spilled_bytes}"
        with file_system.open_output_stream(path) as sink:
            sink.write(matrix.T.ravel().view(np.uint8))
        self.spilled_bytes += matrix.nbytes
        stored = StoredMatrix(matrix, (file_system, path))
        weakref.finalize(stored, self._release_file, path)
        return stored

    def _release_memory(self, size: int) -> None:
        self._free += size

    def _release_file(self, path: str) -> None:
        if self._folder:
            self._folder[0].delete_file(path)


class BlockSequence:
    """An integer sequence that is written in blocks, then read sequentially or by batch lookup."""

    def __init__(self, store: SpillStore, blocks: Iterator[np.ndarray]) -> None:
        self.store = store
        self._pages: list[tuple[StoredMatrix, np.ndarray]] = []
        pending, pending_bytes = [], 0
        for block in blocks:
            pending.append(block)
            pending_bytes += block.nbytes
            if pending_bytes >= 256 * store.batch_rows:
                self._add_page(pending)
                pending, pending_bytes = [], 0
        if pending_bytes:
            self._add_page(pending)
        self._starts = np.cumsum([0, *(offsets[-1] for _, offsets in self._pages)])
        self._loaded = -1, np.empty(0)

    def __len__(self) -> int:
        return int(self._starts[-1])

    def _add_page(self, blocks: list[np.ndarray]) -> None:
        page = np.concatenate([*blocks, np.zeros(WINDOW, blocks[0].dtype)])
        self._pages.append(
            (self.store.put(page[None]), np.cumsum([0, *map(len, blocks)]))
        )

    def _page(self, page_idx: int) -> np.ndarray:
        if self._loaded[0] != page_idx:
            stored, offsets = self._pages[page_idx]
            self._loaded = page_idx, stored.read(0, offsets[-1] + WINDOW)[0]
        return self._loaded[1]

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield ``(position, block)`` for each block, in write order."""
        for page_idx, (_, offsets) in enumerate(self._pages):
            page = self._page(page_idx)
            for start, stop in zip(offsets, offsets[1:]):
                yield int(self._starts[page_idx] + start), page[start:stop]

    def take(self, positions: np.ndarray, *, windows: bool = False) -> np.ndarray:
        """Return the values at ``positions``, reading one page at a time.

        If ``windows`` is set, return the ``WINDOW`` values starting at each position.
        """

        def read_page(page_idx: int, indices: np.ndarray) -> np.ndarray:
            page = self._page(page_idx)
            if not windows:
                return page.take(indices)
            window_dtype = f"V{WINDOW * page.itemsize}"
            sliding_windows = np.ndarray(
                len(page) - WINDOW + 1, window_dtype, page, strides=page.itemsize
            )
            return sliding_windows[indices].view(page.dtype).reshape(-1, WINDOW)

        if len(self._pages) == 1 or not len(positions):
            return read_page(0, positions)
        pages = self._starts.searchsorted(positions, "right") - 1
        values = np.concatenate(
            [
                read_page(x, positions[pages == x] - self._starts[x])
                for x in np.unique(pages)
            ]
        )
        values[np.argsort(pages, kind="stable")] = values.copy()
        return values


def _merge_by_key(matrices: list[np.ndarray], *, presorted: bool = False) -> np.ndarray:
    if presorted and len(matrices) == 1:
        return matrices[0]
    merged = np.empty((len(matrices[0]), sum(x.shape[1] for x in matrices)), np.int64)
    np.concatenate(matrices, axis=1, out=merged)
    return merged.take(
        merged[0].argsort(kind="stable") if presorted else fast_argsort(merged[0]), 1
    )


class PriorityQueue:
    """An external-memory priority queue of tuples of ``width`` integers.

    Each tuple starts with a unique key and is pushed and popped as a matrix column. Tuples below a
    key limit stay in memory, in a few sorted runs of geometrically decreasing length. The rest are
    sorted into runs that the store may spill, and are read back block by block, ordered by each
    block's first key.
    """

    def __init__(self, store: SpillStore, width: int) -> None:
        self._store = store
        self._limit = -1
        self._none = np.empty((width, 0), np.int64)
        self._near: list[np.ndarray] = []
        self._far: list[np.ndarray] = []
        self._far_count = 0
        self._blocks = []
        self._serial = count()

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples in any order."""
        if (below_limit := tuples[0] < self._limit).any():
            runs = self._near
            runs.append(_merge_by_key([tuples.compress(below_limit, axis=1)]))
            while len(runs) > 1 and runs[-2].shape[1] < 4 * runs[-1].shape[1] + 1000:
                runs[-2:] = [_merge_by_key(runs[-2:], presorted=True)]
            tuples = tuples.compress(~below_limit, axis=1)
        self._far.append(tuples)
        self._far_count += tuples.shape[1]
        if self._far_count >= 2 * self._store.batch_rows:
            self._store_far()

    def _store_far(self) -> None:
        """Flush the ``_far`` buffer as a sorted run, in sections that can be freed once read."""
        run, self._far, self._far_count = _merge_by_key([self._none, *self._far]), [], 0
        block_size = self._store.batch_rows // _BLOCKS_PER_BATCH
        for section_start in range(0, run.shape[1], _BLOCKS_PER_SECTION * block_size):
            section = run[
                :, section_start : section_start + _BLOCKS_PER_SECTION * block_size
            ].copy()
            stored = self._store.put(section)
            length = section.shape[1]
            for start in range(0, length, block_size):
                self._defer(
                    section[0, start], stored, start, min(start + block_size, length), 1
                )

    def _defer(
        self, key: int, stored: StoredMatrix, start: int, stop: int, unread: int
    ) -> None:
        heapq.heappush(
            self._blocks, (int(key), next(self._serial), stored, start, stop, unread)
        )

    def _refill(self) -> None:
        """Advance the key limit past a batch of unread blocks and load all tuples below it."""
        self._store_far()
        blocks_to_load, num_unread = [], 0
        while self._blocks and num_unread < _BLOCKS_PER_BATCH:
            blocks_to_load.append(heapq.heappop(self._blocks))
            num_unread += blocks_to_load[-1][-1]
        self._limit = self._blocks[0][0] if self._blocks else _NO_LIMIT
        loaded = []
        for _, _, stored, start, stop, _ in blocks_to_load:
            block = stored.read(start, stop)
            if block[0, -1] >= self._limit:
                split_idx = block[0].searchsorted(self._limit)
                self._defer(block[0, split_idx], stored, start + split_idx, stop, 0)
                block = block[:, :split_idx].copy()
            loaded.append(block)
        self._near = [_merge_by_key(loaded)] if loaded else []

    def peek(self, max_count: int) -> np.ndarray:
        """Return up to ``max_count`` smallest tuples in order; empty only if the queue is empty."""
        if not self._near:
            self._refill()
        heads = [run[:, :max_count] for run in self._near] or [self._none]
        return _merge_by_key(heads, presorted=True)[:, :max_count]

    def discard_below(self, key: int) -> None:
        """Remove the tuples below ``key``. All of them must have been returned by ``peek``."""
        self._near = [
            x[:, x[0].searchsorted(key) :] for x in self._near if x[0, -1] >= key
        ]

    def pop_below(self, key: int) -> np.ndarray:
        """Remove and return all tuples below ``key``, in order."""
        popped = [self._none]
        while (batch := self.peek(self._store.batch_rows)).shape[1] and batch[
            0, 0
        ] < key:
            popped.append(batch[:, : batch[0].searchsorted(key)])
            self.discard_below(popped[-1][0, -1] + 1)
        return np.concatenate(popped, axis=1)
