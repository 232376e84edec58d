"""Rows of parallel numpy arrays, packed by hash bucket so that a shuffle moves blocks instead of single values."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from trendweave.llm.texthash import from_planes, mix, planes


def spread_over(values: np.ndarray, buckets: int) -> np.ndarray:
    """A bucket below ``buckets`` for each 64-bit value."""
    return (mix(values.view(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def pack(bucket: np.ndarray, arrays: dict[str, np.ndarray]) -> Iterator[dict]:
    """One row per bucket: the bucket and, per name, the bytes of its values in their given order."""
    if not len(bucket):
        return
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    cuts = np.flatnonzero(np.diff(bucket)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(bucket)], strict=True):
        part = order[low:high]
        yield {"bucket": int(bucket[low])} | {name: planes(values[part]) for name, values in arrays.items()}


def unpack(rows: pd.DataFrame, kinds: dict[str, type]) -> list[np.ndarray]:
    """The values of all ``rows`` together, one array per name of ``kinds``."""
    return [np.concatenate([from_planes(x, kind) for x in rows[name]] or [np.zeros(0, kind)])
            for name, kind in kinds.items()]


def batch_of(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=schema)
