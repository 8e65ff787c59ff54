"""Python functions over all rows of one key, with columns passed as whole Arrow arrays.

Rows that hold arrays, such as predictors, become one matrix without a Python object for each row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from barsmith.session import ship_package


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long arrays of doubles as a matrix with a line per row."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def arrays(lines: np.ndarray, present: np.ndarray | None = None) -> pa.Array:
    """The lines of a matrix as a column of arrays, null where not ``present``."""
    offsets = np.arange(len(lines) + 1, dtype=np.int32) * lines.shape[1]
    missing = None if present is None else pa.array(~present)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.ascontiguousarray(lines, float).ravel()), mask=missing)


def keep_freed_memory() -> None:
    """Let later steps of this process reuse the memory of freed arrays instead of fetching it anew from the system.

    Models make many short-lived arrays of some 100 KB. By default the C allocator hands these back each time;
    once an array of 16 MB has been freed, it keeps up to 32 MB.
    """
    large = np.empty(1 << 21)
    del large


def apply_by_key(rows: DataFrame, keys: Sequence[str], result: str,
                 make: Callable[[tuple, pa.Table], Mapping[str, Any]]) -> DataFrame:
    """``make(key, table)`` of each key's rows: the columns of ``result``, after those of the key.

    Columns may be arrays, or one value for all rows if another column is an array. NaN becomes null.
    """
    keys = list(keys)
    ship_package(rows.sparkSession)
    schema = T.StructType([rows.schema[k] for k in keys] + T._parse_datatype_string(result).fields)
    fields = to_arrow_schema(schema)

    def apply(key, table):
        keep_freed_memory()
        found = dict(make(tuple(k.as_py() for k in key), table))
        n = max((len(v) for v in found.values() if v is not None and not np.isscalar(v)), default=0)
        columns = []
        for field in fields:
            value = key[keys.index(field.name)].as_py() if field.name in keys else found[field.name]
            if value is None or np.isscalar(value):
                column = pa.repeat(pa.scalar(value, field.type), n)
            elif isinstance(value, (pa.Array, pa.ChunkedArray)):
                column = value.cast(field.type)
            else:
                column = pa.array(value, field.type, from_pandas=True)
            columns.append(column)
        return pa.table(columns, schema=fields)

    return rows.groupBy(*keys).applyInArrow(apply, schema)
