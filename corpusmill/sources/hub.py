"""Read Hub datasets, staged as one JSON record per row with a dataset-specific schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    get,
    isnull,
    lit,
    try_element_at,
    when,
)

from corpusmill.functions.json_values import as_integer, as_object, as_text, with_json
from corpusmill.operators.joins import join_lookup
from corpusmill.sources.columns import LABEL_COLUMN_CANDIDATES, TEXT_COLUMN_CANDIDATES
from corpusmill.sources.entries import entry, explode_entries, make_parse_result
from corpusmill.sources.specs import HUB, filter_sources_by_type

DEFAULT_SPLIT = "train"


def _has_column(name: Column | str) -> Column:
    return coalesce(array_contains("features.name", name), lit(False))


def _detect_column(field: str, candidates: Sequence[str]) -> Column:
    """Use the name in ``field``, else the first candidate present, else the first string column."""
    matches = F.filter(lit(list(candidates)), _has_column)
    string_features = F.filter("features", lambda feature: feature["dtype"] == "string")
    return coalesce(field, get(matches, 0), get(string_features, 0)["name"])


def resolve_hub_layouts(specs: DataFrame) -> DataFrame:
    """Resolve the split, text column, label column and class names for each Hub dataset."""
    text = col("text_column")
    label = col("label_column")
    label_feature = get(
        F.filter("features", lambda feature: feature["name"] == label), 0
    )
    hub_specs = filter_sources_by_type(specs, HUB).withColumns(
        {
            "text_column": _detect_column("text_field", TEXT_COLUMN_CANDIDATES),
            "label_column": _detect_column("label_field", LABEL_COLUMN_CANDIDATES),
        }
    )
    return hub_specs.select(
        "source_id",
        "source",
        coalesce("split_name", lit(DEFAULT_SPLIT)).alias("split_name"),
        text,
        label,
        (_has_column(text) & (isnull(label) | _has_column(label))).alias("loadable"),
        label_feature["class_names"].alias("class_names"),
    )


def _with_parsed_fields(records: DataFrame) -> DataFrame:
    parsed_df = with_json(records, "members", col("record_json"))
    return parsed_df.withColumn("members", as_object(col("members")))


def _read_record(fields: Column) -> Column:
    raw_label = try_element_at(fields, "label_column")
    class_name = get("class_names", as_integer(raw_label).try_cast("int"))
    label = when(isnull("class_names"), as_text(raw_label)).otherwise(class_name)
    text = as_text(try_element_at(fields, "text_column"))
    return make_parse_result(
        when(isnull(fields), "not a JSON object"), array(entry(text, label))
    )


def read_hub(specs: DataFrame, hub_rows: DataFrame) -> DataFrame:
    """Return entry rows from each loadable dataset's selected split, mapping class IDs to names."""
    layouts = resolve_hub_layouts(specs).filter("loadable")
    records = join_lookup(hub_rows, layouts, ["source_id", "split_name"])
    items = records.withColumnRenamed("hub_row_id", "item_id")
    return explode_entries(_with_parsed_fields(items), _read_record(col("members")))


def column_coverage(specs: DataFrame, hub_rows: DataFrame) -> DataFrame:
    """Return each dataset's detected columns and their non-null counts across all splits."""
    layouts = resolve_hub_layouts(specs).select(
        "source_id", "text_column", "label_column", "loadable"
    )
    count_exprs = {
        "n_records": count("*"),
        "n_with_text": count(try_element_at("members", "text_column").cast("string")),
        "n_with_label": count(try_element_at("members", "label_column").cast("string")),
    }
    counts_df = (
        _with_parsed_fields(join_lookup(hub_rows, layouts, ["source_id"]))
        .groupBy("source_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return layouts.join(counts_df, "source_id", "left").fillna(0, list(count_exprs))
