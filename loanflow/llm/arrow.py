"""Small helpers for functions that run over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def list_column(parts: list[np.ndarray], kind: pa.DataType, missing: list[bool] | None = None) -> pa.Array:
    """A list column with one array of numbers per row; rows marked missing are null and must be empty."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(x) for x in parts], out=offsets[1:])
    flat = np.concatenate(parts) if parts else np.zeros(0)
    places = pa.array(offsets, mask=np.array([*missing, False])) if missing and any(missing) else pa.array(offsets)
    return pa.ListArray.from_arrays(places, pa.array(flat.view(kind.to_pandas_dtype()), kind))


def runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Tables holding the consecutive rows of one key each, from a partition sorted by that key (not null)."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = table[key].to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if rest and rest[-1][key][0].as_py() != keys[0]:
            yield pa.concat_tables(rest)
            rest = []
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a:
                yield pa.concat_tables(rest)
                rest = []
            rest.append(table.slice(a, b - a))
    if rest:
        yield pa.concat_tables(rest)
