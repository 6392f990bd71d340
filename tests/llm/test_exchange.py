"""Tests for packing, routing and aggregating blocks in single-hop and multi-hop shuffles."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tunesift.llm import exchange as exchange_module
from tunesift.llm.arrays import unique_with_inverse
from tunesift.llm.exchange import BLOCK_SCHEMA, Exchange, pack, unpack, unpack_all

INT64_EDGE_VALUES = [np.iinfo(np.int64).min, -1, 0, np.iinfo(np.int64).max]


@pytest.fixture(params=[512, 3], ids=["one hop", "three hops"])
def exchange(request, monkeypatch):
    monkeypatch.setattr(exchange_module, "MAX_FAN_OUT", request.param)
    return Exchange.among(20)


@pytest.mark.parametrize(
    "rows", [[[]], [[0, 0]], [INT64_EDGE_VALUES, [1, 255, 256, 70_000]]]
)
def test_packing_round_trip(rows):
    assert unpack(pack(np.array(rows, np.int64))).tolist() == rows


@pytest.mark.parametrize("extra", [[], INT64_EDGE_VALUES])
def test_unique_with_inverse_matches_numpy(extra):
    values = np.append(
        np.random.default_rng(0).integers(-900, 900, 5000), np.array(extra, np.int64)
    )
    for actual, expected in zip(
        unique_with_inverse(values), np.unique(values, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)


def test_entries_are_routed_to_partitions_by_key(spark, exchange):
    keys = np.arange(3000).reshape(3, 1, -1)
    sent = pa.concat_tables(
        exchange.send(7 * i, batch[0], batch) for i, batch in enumerate(keys)
    )
    received = exchange.deliver(
        spark.createDataFrame(sent, BLOCK_SCHEMA), lambda x: x[0]
    ).toArrow()
    for part in range(exchange.parts):
        part_keys = np.hstack(unpack_all(received.filter(pc.field("part") == part)))[0]
        assert (
            sorted(part_keys)
            == np.flatnonzero(exchange.part_of(keys.ravel()) == part).tolist()
        )


def test_each_partition_receives_global_totals_for_its_keys(spark, exchange):
    rng = np.random.default_rng(1)
    expected = Counter()
    keys = {
        part: np.unique([*rng.integers(300, size=part * 5), *INT64_EDGE_VALUES])
        for part in range(0, 20, 2)
    }
    for part, part_keys in keys.items():
        expected.update(dict.fromkeys(part_keys.tolist(), part))
    requests = [
        exchange.ask_totals(part, x, np.full((1, len(x)), part))
        for part, x in keys.items()
    ]
    responses = exchange.answer_totals(
        spark.createDataFrame(pa.concat_tables(requests), BLOCK_SCHEMA)
    ).toArrow()
    for part, part_keys in keys.items():
        totals = exchange.read_totals(
            part_keys, responses.filter(pc.field("part") == part)
        )
        assert totals[0].tolist() == [expected[key] for key in part_keys.tolist()]
