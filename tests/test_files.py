"""Tests that raw files round-trip exactly, regardless of name, size or content."""

import csv
import io
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from litcurate.sinks.csv import format_csv_line, read_csv, write_csv, write_hit_lists
from litcurate.sources import documents, hit_lists, manifests
from litcurate.sources.archives import parse_archives
from litcurate.sources.inputs import read_input
from litcurate.sources.xml_files import (
    parse_article_sets,
    parse_ontology,
    search_counts,
)
from tests import brute_force, odd_rows
from tests.support import assert_same_rows, make_df, put_files, rows

EDGE_CASE_STRINGS = [
    " lead",
    "trail ",
    'a "quote"',
    '"',
    "a,b",
    "x\ny",
    "x\r\ny",
    "x\ry",
    "\\",
    "#é",
    "\0",
]


def test_csv_export_is_valid_csv_and_round_trips(spark, tmp_path):
    df = make_df(spark, "id long, value string", enumerate([*EDGE_CASE_STRINGS, None]))
    export_path = f"{tmp_path}/values"
    write_csv(df.limit(0), export_path, single_file=True)
    assert Path(f"{export_path}.csv").read_text() == "id,value\n"
    write_csv(
        df.repartitionByRange(3, "id").sortWithinPartitions("id"), export_path, True
    )
    with open(f"{export_path}.csv", encoding="utf-8", newline="") as stream:
        assert [row["value"] for row in csv.DictReader(stream)] == [
            *EDGE_CASE_STRINGS,
            "",
        ]
    assert rows(read_csv(spark, export_path, df.schema)) == rows(df)


def test_format_csv_line_produces_valid_csv(spark):
    (line,) = (
        spark.range(1)
        .select(format_csv_line(*map(F.lit, [*EDGE_CASE_STRINGS, None, "", 7])))
        .first()
    )
    assert list(csv.reader(io.StringIO(line, newline=""))) == [
        [*EDGE_CASE_STRINGS, "", "", "7"]
    ]


def test_hit_lists_round_trip_with_valid_and_invalid_file_names(spark, tmp_path):
    valid_names = ["_under.csv", ".dot.csv", " é 100%20+[*].csv", "a:b.csv", ".csv"]
    invalid_names = ["../out.csv", "n" * 300 + ".csv", "nul\0.csv"]
    hits = [
        (name, pmid) for name in valid_names + invalid_names for pmid in (20_000, 3)
    ]
    output_dir = tmp_path / "hit lists"
    hits_df = make_df(spark, "hit_file string, pmid long", [*hits, ("none.csv", None)])
    assert write_hit_lists(hits_df, str(output_dir)) == 9
    written_files = {
        file.name: file.read_text() for file in output_dir.iterdir() if file.is_file()
    }
    assert written_files == dict.fromkeys(valid_names, "PMID\n3\n20000\n") | {
        "none.csv": "PMID\n"
    }
    assert [path.name for path in tmp_path.iterdir()] == [output_dir.name]
    assert rows(
        hit_lists.read_hit_lists(spark, str(output_dir)), "hit_file", "pmid"
    ) == sorted(hits)


@pytest.mark.parametrize("range_bytes", [1, 7, 1 << 20])
def test_hit_file_lines_are_read_once_for_any_split_size(
    spark, tmp_path, monkeypatch, range_bytes
):
    monkeypatch.setattr(hit_lists, "_RANGE_BYTES", range_bytes)
    content = b'7,header\r\n1\r\n\r\n"22",extra\n333333333333\nerror\n1\n4'
    put_files(tmp_path, {"a.csv": content, "empty.csv": b"", "notes.txt": b"x\n9\n"})
    lines = rows(hit_lists.read_hit_lists(spark, str(tmp_path)), "line_no", "pmid")
    assert [pmid for _, pmid in lines] == [1, 22, 333333333333, 1, 4]
    assert len(dict(lines)) == len(lines)


def test_query_terms_are_read_from_first_csv_column(spark, tmp_path):
    put_files(
        tmp_path,
        {"terms.csv": 'Name,Code\r\n"a, ""b""\nc",1\r\n é ,2\r\n,3\r\n'.encode()},
    )
    terms_df = read_input(spark, "query_terms", f"{tmp_path}/terms.csv")
    assert rows(terms_df) == [(None,), (" é ",), ('a, "b"\nc',)]


FIELDS = st.text('ab1," \n\ré', max_size=5)
RECORDS = st.lists(st.lists(FIELDS, min_size=1, max_size=8), max_size=6)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.permutations(brute_force.HEADINGS), RECORDS),
        min_size=8,
        max_size=12,
    )
)
def test_manifest_parsing_matches_stdlib_csv(spark, files):
    def to_csv_bytes(header, records):
        buffer = io.StringIO()
        csv.writer(buffer).writerows([header[1:], *records])
        return buffer.getvalue().encode()

    contents = list(enumerate(to_csv_bytes(*file) for file in files))
    lines_df = manifests.manifest_lines(
        make_df(spark, "id long, manifest_bytes binary", contents), "id"
    )
    assert_same_rows(
        lines_df.drop("last_updated").collect(),
        [
            (file_id, line_no, *line)
            for file_id, content in contents
            for line_no, line in enumerate(
                brute_force.parse_manifest_records(content), 1
            )
        ],
    )


def test_large_quoted_field_is_not_truncated(spark):
    content = odd_rows.manifest('A/1.xml,"' + 'say ""x""\n' * 100_000 + '",T,1,CC0,no')
    lines_df = manifests.manifest_lines(
        make_df(spark, "manifest_bytes binary", [(content,)])
    )
    assert rows(lines_df, F.length("citation"), "pmid") == [(800_000, 1)]


@pytest.mark.parametrize("block_characters", [5, 1 << 20])
def test_read_manifest_tree_preserves_line_order(
    spark, tmp_path, monkeypatch, block_characters
):
    monkeypatch.setattr(manifests, "_BLOCK_CHARACTERS", block_characters)
    name = "oa_g/xml/" + odd_rows.increment_name("g", "2025-01-01")
    lines = [f'A/{n}.xml,"two\r\n""lines""",T,{n},CC0,no\r\n' for n in range(1, 30)]
    content = b"\xef\xbb\xbf\n" + odd_rows.manifest(*lines).rstrip()
    put_files(
        tmp_path,
        {name: content, f"{name}.tmp": content, f"oa_g/xml/old/{name}": content},
    )
    lines_df = manifests.read_manifest_tree(spark, str(tmp_path), shown_root="/mirror")
    assert rows(
        lines_df, "line_no", "pmid", "citation", "retracted", "manifest_path"
    ) == [(n, n, 'two\r\n"lines"', "no", f"/mirror/{name}") for n in range(1, 30)]


def test_manifest_parses_identically_from_binary_column_file_and_stream(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(manifests, "_BLOCK_RECORDS", 3)
    ids = [" 12", "+13", "-5", "014", "1e3", "", "9" * 19, "15"]
    content = odd_rows.manifest(
        *(f'\r\n{n}.xml,"a\nb",T,{pmid},,no' for n, pmid in enumerate(ids))
    )
    put_files(tmp_path, {"tree/oa_g/xml/" + odd_rows.baseline("g"): content})
    writer = manifests.stream_manifest_tree(spark, f"{tmp_path}/tree").writeStream
    options = {
        "path": f"{tmp_path}/streamed",
        "checkpointLocation": f"{tmp_path}/checkpoint",
    }
    writer.trigger(availableNow=True).start(**options).awaitTermination()
    expected = [
        (n, *line)
        for n, line in enumerate(brute_force.parse_manifest_records(content), 1)
    ]
    assert [line[4] for line in expected] == [
        None,
        None,
        None,
        14,
        None,
        None,
        None,
        15,
    ]
    for lines_df in (
        manifests.manifest_lines(make_df(spark, "manifest_bytes binary", [(content,)])),
        manifests.read_manifest_tree(spark, f"{tmp_path}/tree"),
        manifests.manifest_lines(spark.read.parquet(options["path"])),
    ):
        assert rows(lines_df.drop("manifest_path", "last_updated")) == expected


def test_multi_block_manifest_preserves_line_numbers(spark):
    content = odd_rows.manifest(*(f"{n}.xml,,,{n},,no" for n in range(1, 25_001)))
    lines_df = manifests.manifest_lines(
        make_df(spark, "manifest_bytes binary", [(content,)])
    )
    assert rows(lines_df, "line_no", "pmid") == [(n, n) for n in range(1, 25_001)]


# Both manifests are intentionally malformed.
@pytest.mark.parametrize("content", [b"PMID\n\xff\n", b'PMID\n"1\n'])
def test_read_manifest_tree_raises_on_malformed_manifest(spark, tmp_path, content):
    put_files(tmp_path, {"oa_g/xml/" + odd_rows.baseline("g"): content})
    with pytest.raises(ValueError, match="baseline"):
        manifests.read_manifest_tree(spark, str(tmp_path))


def test_archive_exceeding_buffer_limit_is_fully_parsed_or_rejected(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(documents, "_HELD_BYTES", 1000)
    monkeypatch.setattr(documents, "_BATCH_BYTES", 1000)
    archive = odd_rows.tar_gz(*((f"{n}.xml", b"%d" % n) for n in range(1, 51)))
    put_files(tmp_path, {"sound": archive, "cut": archive[:-4]})
    locations = [(name, f"file:{tmp_path}/{name}") for name in ("sound", "cut")]
    parsed_df = parse_archives(
        make_df(spark, "id string, archive_bytes_location string", locations), ["id"]
    )
    assert rows(documents.records(parsed_df), "id", "member_no", "content") == [
        ("sound", n, b"%d" % n) for n in range(1, 51)
    ]
    assert rows(documents.rejected(parsed_df, "id")) == [
        ("cut", "malformed", len(archive) - 4, None)
    ]


def test_parses_deeply_nested_disorders(spark):
    opening_tags = "".join(f'<Disorder id="{n}"><Name>d</Name>' for n in range(3000))
    content = f"<R>{opening_tags}{'</Disorder>' * 3000}</R>".encode()
    parsed_df = parse_ontology(
        make_df(spark, "ontology_files", [("deep.xml", None, content)])
    )
    parent_links = rows(documents.records(parsed_df), "disorder_id", "parent_id")
    assert parent_links == [(0, None), *((n, n - 1) for n in range(1, 3000))]


def test_parses_deeply_nested_article(spark):
    nested_xml = odd_rows.article(
        1, f"<ArticleTitle>{'<i>' * 3000}deep{'</i>' * 3000}</ArticleTitle>"
    )
    sets_df = make_df(
        spark,
        "article_sets",
        [("deep.xml", None, odd_rows.article_set_xml(nested_xml))],
    )
    articles_df = documents.records(parse_article_sets(sets_df))
    assert rows(articles_df, "title", "article_xml") == [("deep", nested_xml)]


def test_xml_external_entities_are_not_resolved(spark, tmp_path):
    put_files(tmp_path, {"count.txt": b"7"})
    doctype = f'<!DOCTYPE R [<!ENTITY e SYSTEM "file://{tmp_path}/count.txt">]>'
    xml = f"{doctype}<R><Count>&e;</Count></R>"
    counts_df = search_counts(
        make_df(spark, "search_summaries", [("a.xml", None, xml)]), default=None
    )
    assert rows(counts_df, "hit_count", "status") == [(None, "malformed")]
