"""Tests for the HTML, feed, CSV and dataset file readers. All test content is synthetic."""

import pytest

from corpusmill.plans import collection
from corpusmill.sources.archives import parse_csv
from corpusmill.sources.entries import ItemParseError
from corpusmill.sources.feeds import parse_feed
from corpusmill.sources.pages import parse_page
from corpusmill.sources.unified import to_corpus
from tests.awkward import FETCHED_AT, TABLES, make_source_spec
from tests.plain_readers import read_csv_rows, read_web_rows
from tests.support import (
    assert_same_rows,
    collect_rows,
    read_output_table,
    write_tables,
)


def test_pages_match_reference_reader(spark, data):
    assert_same_rows(
        collect_rows(collection.scrape_elements(spark, data)),
        read_web_rows(data, "scrape"),
    )


def test_feeds_match_reference_reader(spark, data):
    assert_same_rows(
        collect_rows(collection.parse_feed_entries(spark, data)),
        read_web_rows(data, "rss"),
    )


def test_archives_match_reference_reader(spark, data):
    assert_same_rows(
        collect_rows(collection.load_largest_csv(spark, data)), read_csv_rows(data)
    )


@pytest.mark.parametrize(
    ("page", "selector", "texts"),
    [
        ("<P>a <b>c</b></p><p>&nbsp;</p>", None, ["ac"]),
        ("<div><p>one<p>two</div><p>three", "p", ["onetwo", "two", "three"]),
        ("<p>a<br>b<img src=x/> c<!-- <p>no</p> --> d</p>", "p", ["abcd"]),
        ("<p>a<script>'<p>no</p>'</script><style>p {}</style>b</p>", "p", ["ab"]),
        ('<p title="a > <p>no">x &amp;lt; 1 < 2 &#x41;</p>', "p", ["x &lt; 1 < 2 A"]),
        ("<i class='a b'>1</i><i class=a-b>2</i><i class=A>3</i>", ".a", ["1"]),
        (
            "<p>0</p><div id=m><ul><li class=x><p>1</p></ul><p>2</p></div>",
            "#m li.x p",
            ["1"],
        ),
        ("<div>0<div>1<div>2</div></div></div>", "DIV div", ["12", "2"]),
        ("<p>a</span>b</p></p><p>b</p><p>b</p>", "p", ["ab", "b", "b"]),
    ],
)
def test_parse_page_extracts_selected_text(page, selector, texts):
    assert parse_page(page, selector, "fixed") == [(text, "fixed") for text in texts]


def test_parse_page_rejects_unsupported_selector():
    with pytest.raises(ItemParseError, match="selector"):
        parse_page("<p>a</p>", "div > p", None)


def test_parse_feed_reads_rss_and_atom_and_rejects_truncated_xml():
    rss = (
        "<rss><channel><title>no</title>"
        "<item><title>t</title><description>&amp;lt;b&gt;</description>"
        "<category>A</category><category>B</category></item>"
        "<item><title>title</title><description> </description></item>"
        "<item><description><![CDATA[<p>&amp;</p>]]></description></item><item/></channel></rss>"
    )
    assert parse_feed(rss) == [
        ("&lt;b>", "A"),
        ("title", None),
        ("<p>&amp;</p>", None),
        (None, None),
    ]
    atom = (
        '<a:feed xmlns:a="urn:a"><a:entry><a:summary>s</a:summary>'
        '<a:category term="T">no</a:category></a:entry></a:feed>'
    )
    assert parse_feed(atom) == [("s", "T")]
    with pytest.raises(ItemParseError):
        parse_feed(rss[:-3])


@pytest.mark.parametrize(
    ("content", "entries"),
    [
        (
            '\ufefftext,label\r\n"a,\n""b""\\",01\r\n\r\nNA\n',
            [('a,\n"b"\\', "01"), ("NA", None)],
        ),
        ("id,note,target\n1,x,\n2,,y", [("x", None), (None, "y")]),
        ("id,note\n1.5e3,x", [("x", "x")]),
        ("text\n7", [("7", None)]),
        ("review,text\n" + "r," + "t" * 200_000, [("t" * 200_000, "r")]),
        ("text,label", []),
    ],
    ids=["quoting", "gaps", "fallback", "numbers only", "huge field", "no records"],
)
def test_parse_csv_extracts_text_and_label(content, entries):
    assert parse_csv(content, None, None) == entries


@pytest.mark.parametrize(
    ("content", "label_field", "problem"),
    [
        ('text\nfine\n"open', None, "unclosed quote"),
        ("text\na,b", None, "wider"),
        ("id\n1", None, "no text column"),
        ("", None, "no text column"),
        ("text\na", "verdict", "no column named"),
    ],
)
def test_parse_csv_rejects_invalid_input(content, label_field, problem):
    with pytest.raises(ItemParseError, match=problem):
        parse_csv(content, None, label_field)


def test_largest_csv_is_measured_in_bytes_and_failures_are_reported(spark, tmp_path):
    files = [
        (1, 10, "ascii.csv", "text\nabcde"),
        (3, 10, "tie.csv", "text\nжжж"),
        (2, 10, "wide letters.csv", "text\nяяя"),
        (4, 10, "big.CSV", "text\n" + "x" * 50),
        (5, 11, "unread.csv", None),
        (6, 12, "broken.csv", 'text\n"open and the largest'),
        (7, 12, "fine.csv", "text\nsmall"),
    ]
    data_dir = write_tables(
        tmp_path / "in",
        source_specs=[make_source_spec(1, "Kaggle_Dataset")],
        archive_files=[
            (file_id, download_id, 1, *rest, FETCHED_AT)
            for file_id, download_id, *rest in files
        ],
    )
    rows = collection.load_largest_csv(spark, data_dir, tmp_path / "out").collect()
    assert [(row.file_id, row.text) for row in rows] == [(2, "яяя")]
    errors = read_output_table(spark, tmp_path / "out" / "unreadable")
    assert {row["download_id"]: row["problem"] for row in errors} == {
        11: "no CSV file",
        12: "unclosed quote",
    }


def test_unreadable_responses_are_reported_once(spark, tmp_path):
    collection.unwrap_api_responses(
        spark, write_tables(tmp_path / "in", **TABLES), tmp_path / "out"
    )
    errors = read_output_table(spark, tmp_path / "out" / "unreadable")
    assert sorted((row["response_id"], row["problem"]) for row in errors) == [
        *((i, "entries are not a list of objects") for i in range(3, 8)),
        (8, "not valid JSON"),
        (9, "entries are not a list of objects"),
        (11, "no body"),
        (50, "HTTP status 404"),
        (51, "no answer"),
    ]


@pytest.mark.parametrize(
    ("page", "texts"),
    [
        ("<p>b<!-- cut <p>x", ["b"]),
        ("<p>cut <b cla", ["cut"]),
        ("<p>a</p><![foo><p>b</p><![bar", ["a", "b"]),
        ("<p>a<![CDATA[x></p><p>b &amp", ["a", "b &"]),
    ],
)
def test_parse_page_skips_malformed_markup_and_keeps_surrounding_elements(page, texts):
    assert [text for text, _ in parse_page(page, None, None)] == texts


def test_feed_extensions_do_not_shadow_standard_elements():
    extension = "<m:description>photo</m:description><m:category>jpeg</m:category>"
    item = f"<item>{extension}<description>story</description><category>news</category></item>"
    assert parse_feed(f'<rss xmlns:m="urn:media">{item}</rss>') == [("story", "news")]


def test_dataset_files_of_every_format_are_collected_in_order(spark, tmp_path):
    files = {
        "one/small.csv": "text\nsmall",
        "one/v2/all rows.csv": 'id,note,class\n1," a\n""b"" ",01\n2,,1\n',
        "many/x/a.csv": "text,label\nfrom x,1",
        "many/y/deep/b.csv": "text,label\nfrom y,0\nfrom x,0",
        "hub.json": '{"a.b": "x", "label": 1}\n{cut\n'
        '{"a.b": "y", "label": -1}\n{"a.b": "x", "label": 0}',
        "plain.json": '{"n": 1, "body": "z", "target": true}',
        "plain.csv": 'id,remark,class\n7,"c\\d, e",02\n8,y,3',
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(content)
    write_tables(tmp_path, raw_texts=[(1, "привет", "pos")])
    features = [
        {"name": "a.b", "dtype": "string"},
        {"name": "label", "class_names": ["neg", "pos"]},
    ]
    formats = {
        "one": "archive",
        "many": "archives",
        "plain.json": "json",
        "plain.csv": "csv",
    }
    formats |= dict.fromkeys(
        ["raw_texts.parquet", "absent", "one/small.csv"], "parquet"
    )
    datasets = [
        {"name": "hub", "path": "hub.json", "format": "json", "features": features}
    ]
    datasets += [
        {"name": path, "path": path, "format": fmt} for path, fmt in formats.items()
    ]

    corpus_df = collection.collect_dataset_files(
        spark, str(tmp_path), tmp_path / "out", datasets=datasets
    )
    assert sorted(row[:3] for row in corpus_df.collect()) == [
        ('a\n"b"', "01", "kaggle:one"),
        ("c\\d, e", "02", "hf:plain.csv"),
        ("from x", "1", "kaggle:many"),
        ("from y", "0", "kaggle:many"),
        ("x", "pos", "hf:hub"),
        ("y", None, "hf:hub"),
        ("z", "true", "hf:plain.json"),
        ("привет", "pos", "hf:raw_texts.parquet"),
    ]
    report = (tmp_path / "out" / "COLLECTION_REPORT.md").read_text()
    for line in (
        "hf:hub | 3 | 1",
        "absent | dataset not found",
        "csv | not readable as parquet",
    ):
        assert line in report
    with pytest.raises(RuntimeError, match="No source yielded"):
        collection.collect_dataset_files(spark, str(tmp_path), datasets=datasets[-2:])


def test_source_without_text_column_is_rejected(spark):
    with pytest.raises(ValueError, match="no text column"):
        to_corpus(spark.range(1), "numbers")
