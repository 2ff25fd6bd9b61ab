"""User functions applied to rows: one-to-one maps and generators.

``map_rows`` takes either a Column function (kept JVM-side, inside codegen)
or a plain Python function on values, which runs vectorised in an
Arrow-batched UDF: a NULL arrives as None and integers keep all their digits.
``flat_map_rows`` runs a user's generator over each row with ``mapInArrow``; the generator may yield any number of rows, each
optionally tagged, and the output is partitioned exactly like the input (no
shuffle).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type

from busflow.session import ship_to_workers


def map_rows(df: DataFrame, fn: Callable, col: str, out: str | None = None,
             return_type: T.DataType | str | None = None) -> DataFrame:
    """Apply ``fn`` to column ``col`` of every row, into ``out`` (default: replace ``col``).

    If ``fn`` accepts a Column and returns one, it is used as an expression.
    Otherwise ``fn`` maps one Python value to one value and ``return_type``
    (default string) declares its result type.
    """
    target = out or col
    if return_type is None:
        try:
            expr = fn(F.col(col))
        except Exception:
            expr = None
        if isinstance(expr, Column):
            return df.withColumn(target, expr)
        return_type = T.StringType()
    ship_to_workers()

    result = to_arrow_type(T._parse_datatype_string(return_type) if isinstance(return_type, str) else return_type)

    @F.arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in values.to_pylist()], result)

    return df.withColumn(target, apply(F.col(col)))


def flat_map_rows(df: DataFrame, fn: Callable[[dict], Iterable], schema: T.StructType | str,
                  tag_col: str | None = None) -> DataFrame:
    """Apply a generator to every row; it yields zero or more output rows.

    Yielded items are dicts or tuples matching ``schema``. With ``tag_col``
    the generator may yield ``(tag, row)`` pairs, and the tag lands in that
    column of the output (which must be part of ``schema``).
    """
    out_schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    names = out_schema.names
    ship_to_workers()

    result = to_arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for record in batch.to_pylist():
                for item in fn(record):
                    if tag_col is not None and isinstance(item, tuple) and len(item) == 2 \
                            and isinstance(item[1], (dict, tuple)):
                        tag, value = item
                        value = dict(value) if isinstance(value, dict) else dict(
                            zip([n for n in names if n != tag_col], value))
                        value[tag_col] = tag
                        rows.append(value)
                    elif isinstance(item, dict):
                        rows.append(item)
                    else:
                        rows.append(dict(zip(names, item)))
            yield pa.RecordBatch.from_pylist(rows, result)

    return df.mapInArrow(run, out_schema)
