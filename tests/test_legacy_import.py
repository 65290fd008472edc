"""The old service's text file, with the damage of interrupted appends."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import types as T

from tidemark.session import work_dir
from tidemark.sources.legacy_csv import import_lines, split_lines

SCHEMA = T.StructType([T.StructField("id", T.StringType()), T.StructField("months", T.IntegerType()),
                       T.StructField("charge", T.DoubleType()), T.StructField("note", T.StringType())])

# Lines made up for this test.
WHOLE = ['A1,3,0.1,plain', ' b2 ,0,NaN," 1,234.50 "', 'Ünï,-1,1e300,"say ""no"""', 'A1,3,0.1,plain',
         ',,,x', 'C3,many,7,note', 'D4,5,6.0000000000000001,']
ROWS = [("A1", 3, 0.1, "plain"), (" b2 ", 0, float("nan"), " 1,234.50 "),
        ("Ünï", -1, 1e300, 'say "no"'), ("A1", 3, 0.1, "plain"), (None, None, None, "x"),
        ("C3", None, 7.0, "note"), ("D4", 5, 6.0, None)]
BROKEN = ['A1,3,0.1', 'b2,0,NaN,"cut in quot', 'one,2,3,four,5', 'id']


def imported(spark, lines, end="\n"):
    folder = tempfile.mkdtemp(prefix="tidemark-legacy-")
    with open(os.path.join(folder, "history.csv"), "w", encoding="utf-8", newline="") as file:
        file.write(end.join(lines) + end)
    found = import_lines(spark, folder, SCHEMA, work_dir(spark, "legacy"))
    return (sorted(map(str, map(tuple, found.rows.collect()))),
            sorted(r["line"] for r in found.quarantine.collect()))


def test_whole_lines_are_kept_and_broken_ones_quarantined(spark):
    expected = sorted(map(str, ROWS))
    header = "id,months,charge,note"
    mixed = [*WHOLE[:3], "", BROKEN[0], *WHOLE[3:5], "", *BROKEN[1:], *WHOLE[5:]]
    quarantined = sorted(BROKEN)
    assert imported(spark, [header, *mixed]) == (expected, quarantined)
    assert imported(spark, mixed) == (expected, quarantined)
    assert imported(spark, [header, *mixed, header], end="\r\n") == (expected, quarantined)


def test_an_empty_file_gives_no_rows(spark):
    assert imported(spark, [""]) == ([], [])


def test_each_line_is_parsed_once(spark):
    folder = tempfile.mkdtemp(prefix="tidemark-legacy-")
    with open(os.path.join(folder, "history.csv"), "w", encoding="utf-8") as file:
        file.write("\n".join(WHOLE))
    kept, _ = split_lines(spark, folder, SCHEMA)
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_csv(") == 1
