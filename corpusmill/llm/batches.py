"""Helpers for applying vectorised Python functions to texts in chunks of bounded size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpusmill.llm.arrays import lengths_to_offsets, run_offsets

# Target bytes of text per chunk. Texts are never split, so a chunk may exceed this by one text.
_CHUNK_BYTES = 2 * 2**20

# Takes a batch that has a ``text`` column; returns the output columns by name.
BatchTransform = Callable[[pa.RecordBatch], Mapping[str, Any]]


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def iter_chunks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices of a batch to keep working memory independent of batch size."""
    sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // _CHUNK_BYTES)
    ):
        yield batch.slice(start, end - start)


def map_texts(df: DataFrame, transform: BatchTransform, schema: str) -> DataFrame:
    """Map each chunk of ``df`` to any number of rows with the given ``schema``."""
    output_schema = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch):
                yield pa.RecordBatch.from_pydict(transform(chunk), output_schema)

    return df.mapInArrow(apply, schema)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing any columns with the same names."""
    temp_name = temp_column_name()
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.drop(*field_names).select("*", f"{temp_name}.*").drop(temp_name)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    make_transform: Callable[[], BatchTransform],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, computed from ``inputs``. Only ``inputs`` are sent to Python.

    ``make_transform`` is called once per non-empty task to initialise tables and caches.
    """
    output_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def compute_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = None
        for batch in batches:
            transform = transform or make_transform()
            for chunk in iter_chunks(pa.RecordBatch.from_struct_array(batch)):
                yield pa.RecordBatch.from_pydict(
                    transform(chunk), output_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer does not copy it into each downstream filter.
    return with_fields(df, compute_columns.asNondeterministic()(struct(*inputs)))
