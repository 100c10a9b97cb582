"""Unoptimized reference implementations of the page, feed and CSV readers."""

import html
import io
import re
from collections import defaultdict
from xml.dom import minidom
from xml.parsers.expat import ExpatError

import pandas as pd

from corpusmill.statements import render_sql
from tests.support import run_duckdb_query, read_table_rows

MARKUP_PATTERN = re.compile(
    r"(<!--.*?-->|<(?:script|style)\b.*?</(?:script|style)>"
    r"""|<[a-z/!](?:"[^"]*"|'[^']*'|[^>])*>)""",
    re.DOTALL | re.IGNORECASE,
)


def _parse_elements(page):
    """Return all elements in start-tag order, each with its ancestors and text nodes."""
    elements, open_elements = [], []
    for i, token in enumerate(MARKUP_PATTERN.split(page)):
        tag = re.match(r"<(/?)(\w+)", token)
        if i % 2 == 0:
            for element in open_elements:
                element["nodes"].append(html.unescape(token).strip())
        elif tag and tag[1]:
            open_tags = [element["name"] for element in open_elements]
            if tag[2].lower() in open_tags:
                del open_elements[-1 - open_tags[::-1].index(tag[2].lower()) :]
        elif tag and tag[2].lower() not in ("script", "style", "br", "img", "meta"):
            attributes = {
                name: "".join(value).split()
                for name, *value in re.findall(
                    r"""(\w+)=(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", token
                )
            }
            selectors = {tag[2].lower()}
            selectors.update("." + name for name in attributes.get("class", []))
            selectors.update("#" + name for name in attributes.get("id", []))
            element = {
                "name": tag[2].lower(),
                "traits": selectors,
                "nodes": [],
                "above": open_elements[:],
            }
            elements.append(element)
            open_elements.append(element)
    return elements


def _matches_selector(element, selector_parts):
    if not set(re.findall(r"[.#]?[\w-]+", selector_parts[-1])) <= element["traits"]:
        return False
    return len(selector_parts) == 1 or any(
        _matches_selector(ancestor, selector_parts[:-1])
        for ancestor in element["above"]
    )


def _parse_page_entries(body, spec):
    selector_parts = (spec["selector"] or "p").split()
    texts = [
        "".join(element["nodes"])
        for element in _parse_elements(body)
        if _matches_selector(element, selector_parts)
    ]
    return [(text, spec["fixed_label"]) for text in texts if text]


def _parse_feed_entries(body, spec):
    try:
        document = minidom.parseString(body)
    except ExpatError:
        return []
    label_map = {
        pair["term"]: pair["label"] for pair in reversed(spec["label_map"] or [])
    }
    entries = []
    for item in document.getElementsByTagName("*"):
        if item.localName in ("item", "entry"):
            fields = {}
            for child in item.getElementsByTagName("*"):
                content = child.getAttribute("term") or "".join(
                    n.data for n in child.childNodes
                )
                fields.setdefault(child.localName, content)
            summary = fields.get("description", fields.get("summary", "")).strip()
            entries.append(
                (summary or fields.get("title"), label_map.get(fields.get("category")))
            )
    return entries


def _parse_csv_entries(content, spec):
    try:
        raw_df = pd.read_csv(
            io.StringIO(content), header=None, dtype=str, keep_default_na=False
        )
    except (pd.errors.ParserError, pd.errors.EmptyDataError):
        return []
    columns = {name: values for name, *values in raw_df.fillna("").T.values.tolist()}
    non_numeric_columns = [
        name
        for name, values in columns.items()
        if any(
            value and pd.isna(pd.to_numeric(value, errors="coerce")) for value in values
        )
    ]

    def get_candidate_columns(configured, defaults):
        return (
            [configured]
            if configured
            else [name for name in defaults.split() if name in columns]
            + non_numeric_columns
        )

    text_columns = get_candidate_columns(
        spec["text_field"], "text sentence content review article"
    )[:1]
    label_columns = get_candidate_columns(
        spec["label_field"], "label category class target"
    )[:1]
    if not text_columns or not set(text_columns + label_columns) <= set(columns):
        return []
    return [
        (text, label_columns and columns[label_columns[0]][i] or None)
        for i, text in enumerate(columns[text_columns[0]])
    ]


def _specs(data_dir, source_type):
    return {
        spec["source_id"]: spec
        for spec in read_table_rows(data_dir, "source_specs")
        if (spec["source_type"] or "").lower() == source_type
    }


def _entries_to_rows(id_column, record, entries, source):
    return [
        {id_column: record[id_column]}
        | dict(position=i, text=text.strip(), label=label, source=source)
        for i, (text, label) in enumerate(entries, start=1)
        if text and text.strip()
    ]


def read_web_rows(data_dir, source_type):
    specs = _specs(data_dir, source_type)
    parse_entries = {"scrape": _parse_page_entries, "rss": _parse_feed_entries}[
        source_type
    ]
    rows = []
    for response in {
        r["response_id"]: r for r in read_table_rows(data_dir, "http_responses")
    }.values():
        spec = specs.get(response["source_id"])
        if spec and response["body"] and (response["status_code"] or 400) < 400:
            entries = parse_entries(response["body"], spec)
            rows += _entries_to_rows(
                "response_id", response, entries, f"{source_type}:{spec['locator']}"
            )
    return rows


def read_csv_rows(data_dir):
    specs = _specs(data_dir, "kaggle_dataset")
    files_by_download = defaultdict(list)
    for file in read_table_rows(data_dir, "archive_files"):
        is_csv = file["file_path"].endswith(".csv") and file["content"] is not None
        if is_csv and file["source_id"] in specs:
            files_by_download[file["source_id"], file["download_id"]].append(file)
    rows = []
    for (source_id, _), files in files_by_download.items():
        largest_file = max(
            files, key=lambda file: (len(file["content"].encode()), -file["file_id"])
        )
        entries = _parse_csv_entries(largest_file["content"], specs[source_id])
        rows += _entries_to_rows(
            "file_id", largest_file, entries, f"kaggle:{specs[source_id]['locator']}"
        )
    return rows


def read_enabled_source_rows(data_dir):
    """Return rows from enabled sources in collection order, with ``spec`` and ``collected_at``."""
    specs = {
        spec["source_id"]: spec for spec in read_table_rows(data_dir, "source_specs")
    }
    web_rows = read_web_rows(data_dir, "scrape") + read_web_rows(data_dir, "rss")
    api_rows = run_duckdb_query(data_dir, render_sql("unwrap_api_responses"))
    reader_outputs = [
        (
            "hub_rows",
            "hub_row_id",
            run_duckdb_query(data_dir, render_sql("load_hub_datasets")),
        ),
        ("archive_files", "file_id", read_csv_rows(data_dir)),
        ("http_responses", "response_id", web_rows + api_rows),
    ]
    rows_by_key = {}
    for table, id_column, rows in reader_outputs:
        records_by_id = {
            record[id_column]: record for record in read_table_rows(data_dir, table)
        }
        for row in rows:
            record = records_by_id[row[id_column]]
            collected_at = record["fetched_at"].isoformat(timespec="microseconds")
            sort_key = (record["source_id"], row[id_column], row.get("position"))
            rows_by_key[sort_key] = row | {
                "collected_at": collected_at,
                "spec": specs[record["source_id"]],
            }
    return [
        row
        for _, row in sorted(rows_by_key.items())
        if row["spec"]["enabled"] is not False
    ]
