"""Test that each manifest header is parsed once, as it dominates the cost for short manifests."""

import re

from litcurate.sources.manifests import manifest_lines
from litcurate.sources.tables import read_table
from tests.odd_rows import LATE
from tests.support import physical_plan, rows, write_table


def test_column_lookups_reuse_parsed_header(spark, tmp_path):
    write_table(
        tmp_path, "packages", [("m", "g", LATE, b'"PMID",Other,License\n7,x,CC0\n')]
    )
    lines = manifest_lines(read_table(spark, str(tmp_path), "packages"))
    assert rows(lines, "line_no", "pmid", "license", "retracted") == [
        (1, 7, "CC0", None)
    ]
    assert set(re.findall(r"array_position\((\w+)", physical_plan(lines))) == {"header"}
