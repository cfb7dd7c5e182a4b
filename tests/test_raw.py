"""Reading and reducing the raw wide file from a real CSV.

The CSV rows are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from paneltide.plans.raw import run_reduction
from paneltide.sources.raw import csv_scan, panel_csv_scan, reduce_raw

HEADER = "country,year,iso_code,population,gdp,filler,co2,co2_per_capita\n"


def write_csv(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="raw-csv-")
    path = os.path.join(folder, "raw.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_tokens_quotes_and_year_range(spark):
    path = write_csv(
        HEADER
        + '"Land, North",1950,LN,NA,N/A,x,1.5,\n'
        + '"Say ""hi""",2022,SH,1e3,,x,NaN,0.5\n'
        + 'Ünïcode,1899,UN,1,1,x,1,1\n'
        + 'Region,1950,,1,1,x,1,1\n'
        + 'Region2,1960,NA,1,1,x,1,1\n'
        + 'Blank,,BL,1,1,x,1,1\n'
        + 'Late,2023,LT,1,1,x,1,1\n'
        + '"Land, North",1950,LN,NA,N/A,x,1.5,\n'
    )
    raw = csv_scan(spark, path)
    rows = sorted(tuple(r) for r in reduce_raw(raw).collect())
    assert rows == [
        ("Land, North", 1950, "LN", None, None, 1.5, None),
        ("Land, North", 1950, "LN", None, None, 1.5, None),
        ('Say "hi"', 2022, "SH", 1000.0, None, None, 0.5),
    ]


def test_reduction_job_writes_csv_and_summarises(spark):
    path = write_csv(HEADER + '"A, b",1950,AB,1,2,x,3,4\nC,1960,CC,,,x,,\n')
    out = os.path.join(tempfile.mkdtemp(prefix="reduced-"), "nested", "reduced")
    reduced, summary = run_reduction(spark, path, out)
    assert summary == {"rows": 2, "columns": 7, "min_year": 1950, "max_year": 1960, "countries": 2}
    back = sorted(tuple(r) for r in panel_csv_scan(spark, out).collect())
    assert back == sorted(tuple(r) for r in reduced.collect())
    # Writing again replaces the earlier output.
    run_reduction(spark, path, out)
    assert panel_csv_scan(spark, out).count() == 2


def test_missing_raw_file_is_reported(spark):
    with pytest.raises(FileNotFoundError):
        csv_scan(spark, "/nonexistent/folder/raw.csv")


def test_line_breaks_inside_quotes_need_multiline(spark):
    path = write_csv(HEADER + '"Two\nLines",1950,TL,1,2,x,3,4\nPlain,1951,PL,1,2,x,3,4\n')
    rows = sorted(tuple(r) for r in reduce_raw(csv_scan(spark, path, multiline=True)).collect())
    assert [r[0] for r in rows] == ["Plain", "Two\nLines"]
