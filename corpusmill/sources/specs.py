"""Source specs and the collection settings shared by all sources."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, lower, when

from corpusmill.functions.expressions import lookup

HUB = "hf_dataset"
ARCHIVE = "kaggle_dataset"
PAGE = "scrape"
API = "api"
FEED = "rss"

# Source name prefix for each source type.
NAME_PREFIXES = {
    HUB: "hf:",
    ARCHIVE: "kaggle:",
    PAGE: "scrape:",
    API: "api:",
    FEED: "rss:",
}

# Maps each enable/disable flag in the config file to the source type it controls.
SOURCE_TYPE_BY_CONFIG_KEY = {
    "huggingface": HUB,
    "kaggle": ARCHIVE,
    "scraping": PAGE,
    "api": API,
    "rss": FEED,
}


@dataclass(frozen=True)
class CollectionSettings:
    """Default settings for data collection.

    ``default_cap`` is the row limit for sampled sources that do not set ``max_rows``. A web source
    is valid if any of its first ``validation_entries`` entries has text. Source types in
    ``switched_off`` are skipped.
    """

    default_cap: int = 5000
    validation_entries: int = 10
    switched_off: frozenset[str] = frozenset()

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> CollectionSettings:
        """Build settings from the ``general`` and ``sources`` sections of a parsed config file."""
        general = config.get("general") or {}
        source_flags = config.get("sources") or {}
        if unknown_keys := sorted(set(source_flags) - set(SOURCE_TYPE_BY_CONFIG_KEY)):
            raise ValueError(f"Unknown source switches: {', '.join(unknown_keys)}.")
        return cls(
            default_cap=general.get("max_samples_per_source", cls.default_cap),
            validation_entries=general.get(
                "validation_sample_size", cls.validation_entries
            ),
            switched_off=frozenset(
                SOURCE_TYPE_BY_CONFIG_KEY[key]
                for key, enabled in source_flags.items()
                if not enabled
            ),
        )

    def is_enabled(self) -> Column:
        """Return a predicate for enabled source specs. A null ``enabled`` defaults to true."""
        is_type_disabled = coalesce(
            source_type().isin(sorted(self.switched_off)), lit(False)
        )
        return coalesce("enabled", lit(True)) & ~is_type_disabled

    def row_cap(self) -> Column:
        """Return the maximum number of rows to sample for a source spec."""
        source_limit = when(col("max_rows") > 0, col("max_rows"))
        return coalesce(source_limit, lit(self.default_cap)).cast("long")


DEFAULT_SETTINGS = CollectionSettings()


def source_type() -> Column:
    """Return a source spec's type, normalized to lowercase."""
    return lower("source_type")


def source_name() -> Column:
    """Build the source name for output rows from a source spec, or null for an unknown type."""
    return concat(lookup(NAME_PREFIXES, source_type()), "locator")


def filter_sources_by_type(specs: DataFrame, *types: str) -> DataFrame:
    """Filter specs to the given types, add the ``source`` name and lowercase the type."""
    filtered_specs = specs.filter(source_type().isin(*types))
    return filtered_specs.withColumns(
        {"source": source_name(), "source_type": source_type()}
    )
