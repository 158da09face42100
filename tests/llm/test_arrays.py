"""Test that integer array packing is lossless."""

from itertools import chain

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from metermill.llm import arrays


@settings(database=None, deadline=None, derandomize=True)
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_pack_unpack_round_trip(lists):
    values = np.array([*chain.from_iterable(lists)], np.int64)
    lengths = np.array([*map(len, lists)], np.int64)
    unpacked = arrays.unpack_lists(arrays.pack_lists(values, lengths))
    assert [part.tolist() for part in unpacked] == [values.tolist(), lengths.tolist()]
    assert arrays.unpack(arrays.pack(values)).tolist() == values.tolist()
    assert arrays.unpack_sorted(arrays.pack_sorted(np.sort(values))).tolist() == sorted(
        values
    )
