"""Apply Python functions to text columns in bounded chunks and add the results as columns."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from halfpast.functions.numeric import quote_identifier

# Approximate bytes of text per chunk. A single text that exceeds this is not split.
CHUNK_BYTES = 1 << 20


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, escaping any special characters."""
    return col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with the empty string."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with the columns of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def prefix_fields(schema: str, prefix: str) -> str:
    """Prefix each field name in a DDL schema string. Only simple types are supported."""
    fields = (field.split() for field in schema.split(","))
    return ", ".join(
        f"{quote_identifier(prefix + name)} {dtype}" for name, dtype in fields
    )


def chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices that split a batch into chunks of about :data:`CHUNK_BYTES`."""
    chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // CHUNK_BYTES
    boundaries = (np.flatnonzero(np.diff(chunk_ids)) + 1).tolist()
    return map(slice, [0, *boundaries], [*boundaries, len(texts)])


def map_chunks(
    func: Callable[..., Iterable[tuple]], schema: str, text: Column, *other_cols: Column
) -> Column:
    """Build a struct column with ``func``, which maps one list per column to one tuple per row."""
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = []
        for rows in chunk_slices(columns[0]):
            values = func(*(column[rows].to_pylist() for column in columns))
            results.append(pa.array(list(values), arrow_type))
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, struct_type)(text, *other_cols)


def map_texts(
    func: Callable[..., tuple], schema: str, text: Column, *other_cols: Column
) -> Column:
    """Like :func:`map_chunks`, but call ``func`` once per row."""
    return map_chunks(lambda *columns: map(func, *columns), schema, text, *other_cols)


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    Uses a generator expression so that a downstream filter on a field cannot recompute the struct.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in df.select(fields).columns}
    other_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in field_names
    ]
    return df.select(*other_cols, fields)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model along with its code. Each worker caches it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Unpickles to the wrapped object, even where this package is not installed."""

    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
