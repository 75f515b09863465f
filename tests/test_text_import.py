"""Importing text: every readable record keeps its values to the character, all others are set aside."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from hirelens.functions.columns import strict_date, strict_long
from hirelens.schemas import CANDIDATES
from hirelens.sources.text_import import import_text, quarantined

HEADER = "candidate_id,source_channel,role_applied,years_experience,expected_salary,date_sourced\n"
DAY = datetime.date(2024, 2, 29)


def test_text_survives_and_malformed_records_are_set_aside(spark, tmp_path):
    # Made-up records, some deliberately corrupted.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes((HEADER + '''1,"a ""b"", c","two
lines",3,50000,2024-02-29
2,,"",,,
3, \t x ,"\r\nz",-1,+7,2024-02-29
4,x,y,3,50000,2024-02-30
5,x,y,3,50000,29/02/2024
6,x,y,n/a,50000,2024-02-29
7,x,y,3.0,50000,2024-02-29
8,x,y
''').encode())
    (tmp_path / "in" / "b.csv").write_bytes((HEADER + '''9,x,y,3,99999999999999999999,2024-02-29
10,x,y,"",1,2024-02-29
11,x,y,1,1,2024-2-29
12,x,"y
z",oops,1,2024-02-29
13,x,y,1,1,2024-02-29,more
14,x,y,1,1,2024-02-29
''').encode())
    for _ in range(2):
        rows = import_text(spark, str(tmp_path / "in"), CANDIDATES, str(tmp_path / "out"))
        assert rows.schema == CANDIDATES
        assert sorted(tuple(r) for r in rows.collect()) == [
            (1, 'a "b", c', "two\nlines", 3, 50000, DAY), (2, None, "", None, None, None),
            (3, " \t x ", "\r\nz", -1, 7, DAY), (14, "x", "y", 1, 1, DAY)]
    aside = {r.record: r.reason for r in quarantined(spark, str(tmp_path / "out")).collect()}
    assert len(aside) == 10
    assert aside["8,x,y"] == aside["13,x,y,1,1,2024-02-29,more"] == "fields"
    reasons = sorted(aside.values())
    assert reasons == ["bigint:expected_salary"] + ["bigint:years_experience"] * 4 + ["date:date_sourced"] * 3 + ["fields"] * 2
    assert any('"role_applied":"y\\nz","years_experience":"oops"' in record for record in aside)


@pytest.mark.parametrize("text, date", [("2024-02-29", DAY), ("2023-02-29", None), ("2024-2-29", None), (" 2024-02-29", None), ("2024-02-29\n", None),
                                        ("2024-02-29 10:00", None), ("29/02/2024", None), ("", None), (None, None), ("2024-13-01", None)])
def test_strict_date(spark, text, date):
    assert spark.createDataFrame([(text,)], "c string").select(strict_date("c")).first()[0] == date


@pytest.mark.parametrize("text, number", [("7", 7), ("-7", -7), ("7.0", None), (" 7", None), ("7\n", None), ("", None), ("1e3", None),
                                          ("9223372036854775808", None), ("-9223372036854775808", -2 ** 63), (None, None)])
def test_strict_long(spark, text, number):
    assert spark.createDataFrame([(text,)], "c string").select(strict_long(F.col("c"))).first()[0] == number
