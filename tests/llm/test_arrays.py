"""Test that Arrow rebatching preserves rows and their order while bounding per-task memory."""

from __future__ import annotations

import pyarrow as pa
import pytest

from airloom.llm import arrays


def split_into_batches(values, size):
    batch = pa.record_batch({"value": values})
    return [
        batch[:0],
        *(batch[start : start + size] for start in range(0, len(values), size)),
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_rebatch_by_size_splits_after_row_that_reaches_limit(size):
    lengths = [400, 400, 400, 5_000, 0, 990, 1]
    batches = arrays.rebatch_by_size(
        split_into_batches(list(map(bytes, lengths)), size), "value", 1_000
    )
    actual = [list(map(len, batch["value"].to_pylist())) for batch in batches]
    assert actual == [[400, 400, 400], [5_000], [0, 990], [1]]


@pytest.mark.parametrize("size", [1, 2, 3, 100])
def test_rebatch_by_key_keeps_groups_intact_with_bounded_buffering(size):
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4, 5, 5]
    batches = arrays.rebatch_by_key(split_into_batches(keys, size), "value")
    actual = [batch["value"].to_pylist() for batch in batches]
    assert sum(actual, []) == keys
    assert sum(len(set(batch)) for batch in actual) == 5
    assert max(map(len, actual)) < 5 + size
