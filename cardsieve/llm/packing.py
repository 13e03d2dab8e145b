"""Pack integer columns into a single binary value, reducing shuffle size to about four bytes per n-gram.

One Spark row per n-gram would take ten times as much.
"""

from collections.abc import Iterator

import numpy as np
import zstandard

from cardsieve.llm.arrays import find_run_starts


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Serialize sorted 63-bit ``keys`` (delta-encoded) and 32-bit ``values``, compressing them by byte plane."""
    stream = zstandard.ZstdCompressor(level=1).compressobj(
        size=len(keys) * (8 + 4 * len(values))
    )
    chunks = []
    for column in [
        np.diff(keys, prepend=0).astype("<u8"),
        *(column.astype("<u4") for column in values),
    ]:
        for plane in column.view(np.uint8).reshape(-1, column.itemsize).T:
            chunks += [
                stream.compress(plane.tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join(chunks) + stream.flush()


def unpack(packed: bytes, num_value_cols: int) -> list[np.ndarray]:
    """Deserialize the keys and ``num_value_cols`` value columns written by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        8 + 4 * num_value_cols, -1
    )
    deltas, *columns = [
        np.ascontiguousarray(column.T).view(f"<u{len(column)}").ravel().astype(np.int64)
        for column in np.split(planes, range(8, len(planes), 4))
    ]
    return [np.cumsum(deltas), *columns]


def group_indices_by_shard(shard_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard id with the sorted indices at which it occurs."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shard_ids[order])
    return zip(shard_ids[order[starts]].tolist(), np.split(order, starts[1:]))
