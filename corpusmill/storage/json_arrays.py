"""Read and write JSON array files, the import and export format of review tools."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    isnull,
    lit,
    ltrim,
    posexplode_outer,
    size,
)

from corpusmill.storage.folders import Location


def write_json_arrays(documents: DataFrame, output_dir: Location) -> None:
    """Write a column of JSON documents to a new directory, as one ``.json`` array per partition."""

    def wrap_in_json_array(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        prefix = "["
        for batch in filter(len, batches):
            prefixes = pa.array([prefix] + [","] * (len(batch) - 1))
            prefix = ","
            yield pa.record_batch(
                {"value": pc.binary_join_element_wise(prefixes, batch[0], "")}
            )
        if prefix == ",":
            yield pa.record_batch({"value": ["]"]})

    writer = documents.mapInArrow(wrap_in_json_array, "value string").write
    writer.options(maxRecordsPerFile=0, compression="none").text(output_dir.path)
    for name in output_dir.names():
        if name.endswith(".txt"):
            if not (output_dir / name).size():
                (output_dir / name).write_text("[]\n")
            (output_dir / name).rename(output_dir / f"{name.removesuffix('.txt')}.json")


def read_json_arrays(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Return ``file_name``, 1-based ``position`` and JSON string ``value`` for each array element.

    A file that is not a JSON array produces one row with a null position.
    """
    files = spark.read.text(paths, wholetext=True)
    elements = from_json(ltrim("value", lit("\ufeff")), "array<string>")
    parsed_df = files.select(
        "_metadata.file_name", explode(array(elements)).alias("elements")
    )
    filtered_df = parsed_df.filter(isnull("elements") | (size("elements") > 0))
    exploded_df = filtered_df.select(
        "file_name", posexplode_outer("elements").alias("index", "value")
    )
    return exploded_df.select(
        "file_name", (col("index") + 1).alias("position"), "value"
    )
