"""Shuffle per-token values for a whole corpus in compressed blocks.

A Spark row takes dozens of bytes, several times the size of the word it would describe. Instead,
each row holds a block of integer columns sent from one logical partition (``part``) to another.
A partition sends to at most ``MAX_FAN_OUT`` others. With more partitions, blocks are routed in
multiple hops, one per digit of the destination ID. This keeps blocks large and limits skew: no
partition receives a hot key from more than ``MAX_FAN_OUT`` senders.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from tunesift.llm.arrays import mix64, sum_by_key
from tunesift.llm.rows import slice_batches

MAX_FAN_OUT = 512

BLOCK_SCHEMA = "part long, sender long, block binary"

# Smaller sections are not worth the overhead of a separate entropy coding table.
_MIN_SECTION_BYTES = 1500
_BLOCK_ARROW_SCHEMA = pa.schema(
    {"part": pa.int64(), "sender": pa.int64(), "block": pa.binary()}
)


def pack(columns: np.ndarray) -> bytes:
    """Compress integer columns (one per matrix row), splitting each into byte planes."""
    num_columns, length = columns.shape
    values = np.ascontiguousarray(columns, np.int64).view(np.uint64)
    widths = bytes(
        (int(x).bit_length() + 7) // 8 for x in values.max(axis=1, initial=0)
    )
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(widths) * length)
    output = [struct.pack("<II", num_columns, length), widths]
    for column, width in zip(
        values.view(np.uint8).reshape(num_columns, length, 8), widths
    ):
        planes = np.ascontiguousarray(column.T[:width])
        for section in planes if length >= _MIN_SECTION_BYTES else [planes.ravel()]:
            output += [
                stream.compress(section),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*output, stream.flush()])


def unpack(block: bytes) -> np.ndarray:
    """Decompress a block created by ``pack`` into the original matrix."""
    num_columns, length = struct.unpack_from("<II", block)
    widths = block[8 : 8 + num_columns]
    payload = block[8 + num_columns :]
    planes = iter(
        np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(
            sum(widths), length
        )
    )
    columns = np.zeros((num_columns, length, 8), np.uint8)
    for column, width in zip(columns, widths):
        for byte_index in range(width):
            column[:, byte_index] = next(planes)
    return columns.view(np.int64).reshape(num_columns, length)


def to_block_table(sender: int, messages: Iterable[tuple[int, np.ndarray]]) -> pa.Table:
    """Build a ``BLOCK_SCHEMA`` table from (destination partition, matrix) pairs."""
    rows = [
        {"part": part, "sender": sender, "block": pack(matrix)}
        for part, matrix in messages
    ]
    return pa.Table.from_pylist(rows, _BLOCK_ARROW_SCHEMA)


def unpack_all(blocks: pa.Table) -> list[np.ndarray]:
    """Decompress a table of blocks into matrices, ordered by sender."""
    return [unpack(block.as_py()) for block in blocks.sort_by("sender")["block"]]


@dataclass(frozen=True)
class Exchange:
    """One shuffle hop, routing on the digit of the destination ID selected by ``stride``."""

    parts: int
    fan_out: int
    stride: int = 1

    @classmethod
    def among(cls, min_partitions: int) -> Exchange:
        """Create the first hop, rounding ``min_partitions`` up to a power of the fan-out."""
        hops = max(1, math.ceil(math.log(max(min_partitions, 1), MAX_FAN_OUT)))
        fan_out = math.ceil(max(min_partitions, 1) ** (1 / hops))
        return cls(fan_out**hops, fan_out)

    def _onward(self) -> Exchange | None:
        stride = self.stride * self.fan_out
        return replace(self, stride=stride) if stride < self.parts else None

    def part_of(self, keys: np.ndarray) -> np.ndarray:
        """Return the hash partition ID of each key."""
        return mix64(keys) % self.parts

    def _routes(
        self, sender: int, destinations: np.ndarray
    ) -> list[tuple[int, np.ndarray]]:
        """Return a sender's (target partition, entry indices) pairs for this hop, in order."""
        digits = (destinations // self.stride % self.fan_out).astype(np.uint16)
        buckets = np.split(
            np.argsort(digits, kind="stable"), np.cumsum(np.bincount(digits))
        )
        base_part = sender - sender // self.stride % self.fan_out * self.stride
        return [
            (base_part + i * self.stride, idx)
            for i, idx in enumerate(buckets)
            if len(idx)
        ]

    def send(self, sender: int, keys: np.ndarray, columns: np.ndarray) -> pa.Table:
        """Partition entries by key into outgoing blocks for this hop. Runs inside a task."""
        routes = self._routes(sender, self.part_of(keys))
        return to_block_table(
            sender, ((part, columns.take(idx, axis=1)) for part, idx in routes)
        )

    def deliver(
        self, sent_df: DataFrame, key_fn: Callable[[np.ndarray], np.ndarray]
    ) -> DataFrame:
        """Route sent blocks through the remaining hops; ``key_fn`` extracts a matrix's keys."""
        if not (next_hop := self._onward()):
            return sent_df

        def forward(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, "block"):
                # Only the digits routed so far matter, so merge blocks that match on them.
                routed = batch["part"].to_numpy() % next_hop.stride
                for sender in np.unique(routed).tolist():
                    columns = np.hstack(
                        unpack_all(pa.table(batch.filter(routed == sender)))
                    )
                    salt = int(mix64(columns[:, 0]).sum()) % (
                        self.parts // next_hop.stride
                    )
                    salted_sender = sender + salt * next_hop.stride
                    yield from next_hop.send(
                        salted_sender, key_fn(columns), columns
                    ).to_batches()

        sorted_df = sent_df.repartition("part").sortWithinPartitions(
            sent_df["part"] % next_hop.stride
        )
        return next_hop.deliver(sorted_df.mapInArrow(forward, BLOCK_SCHEMA), key_fn)

    def ask_totals(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Build blocks that contribute local ``counts`` and request the totals for ``keys``.

        Runs inside a task. ``keys`` must be sorted and distinct.
        """
        return to_block_table(
            sender,
            (
                (
                    part,
                    np.vstack(
                        [np.diff(keys[idx], prepend=0), counts.take(idx, axis=1)]
                    ),
                )
                for part, idx in self._routes(sender, self.part_of(keys))
            ),
        )

    def _passed_on(self, requests_df: DataFrame) -> DataFrame:
        """Partially aggregate the previous hop's requests by key and forward them."""

        def forward_requests(blocks: pa.Table) -> pa.Table:
            keys, sums, _ = _aggregate_requests(blocks)
            return self.ask_totals(blocks["part"][0].as_py(), keys, sums)

        return requests_df.groupBy("part").applyInArrow(forward_requests, BLOCK_SCHEMA)

    def totals_as_rows(self, requests_df: DataFrame, names: list[str]) -> DataFrame:
        """Return one row per ``key`` with totals in columns ``names``, instead of responding."""
        if next_hop := self._onward():
            return next_hop.totals_as_rows(next_hop._passed_on(requests_df), names)

        def aggregate_to_rows(blocks: pa.Table) -> pa.Table:
            keys, sums, _ = _aggregate_requests(blocks)
            return pa.table([keys, *sums], ["key", *names])

        schema = ", ".join(f"{name} long" for name in ["key", *names])
        return requests_df.groupBy("part").applyInArrow(aggregate_to_rows, schema)

    def answer_totals(self, requests_df: DataFrame) -> DataFrame:
        """Sum all counts by key and send each partition the totals it requested."""
        next_hop = self._onward()

        def respond(blocks: pa.Table, responses: pa.Table | None) -> pa.Table:
            keys, sums, sender_indices = _aggregate_requests(blocks)
            totals = (
                sums if responses is None else next_hop.read_totals(keys, responses)
            )
            senders = sorted(blocks["sender"].to_pylist())
            messages = zip(
                senders, (totals.take(idx, axis=1) for idx in sender_indices)
            )
            return to_block_table(blocks["part"][0].as_py(), messages)

        grouped = requests_df.groupBy("part")
        if next_hop is None:
            return grouped.applyInArrow(
                lambda blocks: respond(blocks, None), BLOCK_SCHEMA
            )
        responses_df = next_hop.answer_totals(next_hop._passed_on(requests_df))
        return grouped.cogroup(responses_df.groupBy("part")).applyInArrow(
            respond, BLOCK_SCHEMA
        )

    def read_totals(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Decode the totals for the ``keys`` this partition requested.

        Runs inside a task. ``keys`` must not be empty.
        """
        order = np.concatenate([idx for _, idx in self._routes(0, self.part_of(keys))])
        received = np.hstack(unpack_all(responses))
        totals = np.empty_like(received)
        totals[:, order] = received
        return totals


def _aggregate_requests(
    blocks: pa.Table,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the distinct request keys, their sums, and each sender's indices into them."""
    requests = unpack_all(blocks)
    keys = np.concatenate([np.cumsum(request[0]) for request in requests])
    unique_keys, sums, inverse = sum_by_key(
        keys, np.hstack([request[1:] for request in requests])
    )
    return (
        unique_keys,
        sums,
        np.split(inverse, np.cumsum([x.shape[1] for x in requests])[:-1]),
    )
