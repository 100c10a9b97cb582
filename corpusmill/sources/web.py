"""Parse logged HTTP responses as pages, API responses or feeds, depending on the source type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from corpusmill.functions.json_values import with_json
from corpusmill.operators.dedup import deduplicate_by_id
from corpusmill.operators.joins import join_lookup
from corpusmill.sources.apis import read_api
from corpusmill.sources.entries import explode_entries, make_parse_result
from corpusmill.sources.feeds import read_feed
from corpusmill.sources.pages import read_page
from corpusmill.sources.specs import API, FEED, PAGE, filter_sources_by_type
from corpusmill.storage.workspace import stage

WEB_TYPES = (PAGE, API, FEED)
_MARKUP_READERS = {PAGE: read_page, FEED: read_feed}


def read_responses(
    specs: DataFrame, responses: DataFrame, types: Sequence[str] = WEB_TYPES
) -> DataFrame:
    """Parse deduplicated responses for the given source types into entry rows in one pass.

    ``responses`` may be a streaming DataFrame. A failed request is an error regardless of its body.
    """
    sources = filter_sources_by_type(specs, *types)
    matched_df = join_lookup(responses, sources, ["source_id"], "left_semi")
    deduped_df = deduplicate_by_id(matched_df, "response_id").withColumnRenamed(
        "response_id", "item_id"
    )
    items = join_lookup(deduped_df, sources, ["source_id"])

    fetch_error = (
        when(isnull("status_code"), "no answer")
        .when(col("status_code") >= 400, format_string("HTTP status %d", "status_code"))
        .when(isnull("body"), "no body")
    )
    result = when(isnotnull(fetch_error), make_parse_result(fetch_error, lit(None)))
    for source_type in types:
        should_parse = (col("source_type") == source_type) & isnull(fetch_error)
        # Python UDFs run on every row, so null out the bodies this parser should skip.
        body = when(should_parse, col("body"))
        if source_type == API:
            items = with_json(items, "document", body, valid="is_valid")
            result = result.when(
                should_parse, read_api(col("document"), col("is_valid"))
            )
        else:
            result = result.when(should_parse, _MARKUP_READERS[source_type](body))
    return explode_entries(items, result)


def latest_responses(responses: DataFrame) -> DataFrame:
    """Return the latest response for each source without shuffling response bodies."""
    latest_id = F.max(struct("fetched_at", "response_id"))["response_id"].alias(
        "response_id"
    )
    latest_keys = stage(responses.groupBy("source_id").agg(latest_id))
    return join_lookup(
        responses, latest_keys, ["source_id", "response_id"], "left_semi"
    )
