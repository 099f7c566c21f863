"""Helpers for operators that add columns to a table in Arrow batches."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T


def with_fields(df: DataFrame, *fields: T.StructField, without: tuple[str, ...] = ()) -> T.StructType:
    """The table's schema with `fields` at the end, replacing columns of the same name."""
    gone = {f.name.lower() for f in fields} | {name.lower() for name in without}
    return T.StructType([f for f in df.schema.fields if f.name.lower() not in gone] + list(fields))


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with underscores before it until no column of the table has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def with_columns(rows: pa.Table | pa.RecordBatch, schema: T.StructType, **columns: pa.Array) -> pa.RecordBatch:
    """The batch in the order of `schema`, taking `columns` in place of its own."""
    return pa.RecordBatch.from_arrays(
        [columns[f.name] if f.name in columns else rows.column(rows.schema.get_field_index(f.name)) for f in schema.fields],
        names=[f.name for f in schema.fields],
    )


def strings(values: list[bytes]) -> pa.Array:
    """UTF-8 byte strings as a text column."""
    return pa.array(values, pa.binary()).view(pa.string())
