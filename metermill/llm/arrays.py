"""NumPy helpers for ragged arrays: many short lists stored as flat values plus list lengths."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + lengths[i])`` for every ``i``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; an oversized item gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def row_change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first row is always flagged."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted unique values. Sorting is faster here than ``np.unique``'s hashing."""
    sorted_values = np.sort(values)
    return sorted_values[row_change_mask(sorted_values)]


def pack(values: np.ndarray) -> bytes:
    """Compress non-negative integers with zstd after byte-shuffling them by significance."""
    downcast = values.astype(np.min_scalar_type(values.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(len(values), downcast.itemsize).T
    return bytes([downcast.itemsize]) + zstandard.compress(
        np.ascontiguousarray(byte_planes).data, 1
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack`` into 64-bit integers."""
    width = packed[0]
    byte_planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        width, -1
    )
    return np.stack(byte_planes, axis=1).view(f"u{width}").ravel().astype(np.int64)


def pack_sorted(values: np.ndarray) -> bytes:
    """Delta-encode and compress ascending non-negative integers."""
    return pack(np.diff(values, prepend=0))


def unpack_sorted(packed: bytes) -> np.ndarray:
    """Decode the output of ``pack_sorted``."""
    return np.cumsum(unpack(packed))


def pack_lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Encode each list of non-negative integers as a binary string of base-128 varints.

    Unlike ``pack``, this has no per-list overhead, so it scales to many short lists.
    """
    max_width = max(1, -(-int(values.max(initial=0)).bit_length() // 7))
    varint_bytes = np.empty((len(values), max_width), np.uint8)
    for byte_index in range(max_width):
        varint_bytes[:, byte_index] = (
            values.astype(np.uint8) | (values > 0x7F).view(np.uint8) << 7
        )
        values = values >> 7
    used_mask = np.ones(varint_bytes.shape, bool)
    used_mask[:, 1:] = varint_bytes[:, :-1] > 0x7F
    data = varint_bytes[used_mask]
    offsets = np.append(0, np.flatnonzero(data <= 0x7F) + 1)[
        lengths_to_offsets(lengths)
    ].astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def unpack_lists(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of ``pack_lists`` into flat values and list lengths."""
    encoded_lists = packed.to_numpy(zero_copy_only=False)
    data = np.frombuffer(b"".join(encoded_lists), np.uint8)
    end_indices = np.flatnonzero(data <= 0x7F)
    values = data[end_indices].astype(np.int64)
    widths = np.diff(end_indices, prepend=-1).astype(np.uint8)
    for lookback in range(1, widths.max(initial=0)):
        values = np.where(
            widths > lookback,
            values << 7 | data.take(end_indices - lookback) & 0x7F,
            values,
        )
    offsets = lengths_to_offsets(np.fromiter(map(len, encoded_lists), np.int64))
    return values, np.diff(np.searchsorted(end_indices, offsets))
