"""Delimited-file ingest on small files written here, odd rows included."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from rxpanel.sources.files import read_delimited, read_yearly
from rxpanel.sources.published import column_arrivals, load_published

COLUMNS = ["id", "name", "city", "amount"]


def _write(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def test_read_yearly_keeps_short_rows_and_quarantines_long_ones(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-")
    y1 = _write(folder, "y2019.csv", [
        "id,name,city,amount",
        '1,"Smith, Jo",Reno,10',
        '2,"",,20',            # quoted empty name stays empty text; missing city is null
        "3,Lee",               # short row: trailing fields null
        "4,Kim,Elko,30,extra",  # one field too many: quarantined
        "5, Ann ,Ely ,40",      # surrounding spaces are kept as delivered
    ])
    y2 = _write(folder, "y2020.csv", [
        "id,name,city,amount",
        '6,"Broken,Reno,1',     # unbalanced quote: quarantined
        "7,Ray,Vegas,",
    ])
    good, bad = read_yearly(spark, {2019: y1, 2020: y2}, COLUMNS)
    rows = sorted(tuple(r) for r in good.select(*COLUMNS, "year").collect())
    assert rows == [
        ("1", "Smith, Jo", "Reno", "10", 2019),
        ("2", "", None, "20", 2019),
        ("3", "Lee", None, None, 2019),
        ("5", " Ann ", "Ely ", "40", 2019),
        ("7", "Ray", "Vegas", None, 2020),
    ]
    rejects = sorted((r["year"], r["reason"]) for r in bad.collect())
    assert rejects == [(2019, "too_many_fields"), (2020, "unparsable")]


def test_columns_are_found_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-")
    y1 = _write(folder, "y2019.csv", ["\ufeffNAME,Note,Id,amount,city", 'Lee,"a,b",1,5,Reno', "Kim,,2", "Ann,,3,7,Ely,more,and more"])
    y2 = _write(folder, "y2020.csv", ["id,name", "4,Ray"])
    good, bad = read_yearly(spark, {2019: y1, 2020: y2}, COLUMNS)
    assert sorted(tuple(r) for r in good.collect()) == [
        ("1", "Lee", "Reno", "5", 2019), ("2", "Kim", None, None, 2019), ("4", "Ray", None, None, 2020)]
    assert [(r.reason, r.raw_record) for r in bad.collect()] == [("too_many_fields", "Ann,,3,7,Ely,more,and more")]


def test_line_breaks_stay_inside_quotes(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-")
    path = _write(folder, "y2019.csv", ["\ufeffid,name", '1," a\n""b"", c "', '2,"x\ny",z', "3"])
    rows = read_delimited(spark, path, {"key": "id", "who": "name"}, multi_line=True).collect()
    assert [(r.key, r.who, r.reason) for r in rows] == [
        ("1", ' a\n"b", c ', None), ("2", "x\ny", "too_many_fields"), ("3", None, None)]


def test_published_files_become_typed_tables(spark):
    folder = tempfile.mkdtemp(prefix="run-ingest-")
    y1 = _write(folder, "y2021.csv", ["StateDesc,Year,LocationName,Data_Value,Measure", "Ohio,2021,Allen,30.5,Obesity", "Utah,2021,,x,Obesity"])
    y2 = _write(folder, "y2022.csv", ["Measure,Data_Value,LocationName,StateDesc", "Sleep,12,Cache,Utah", "Sleep,12,Cache,Utah,1"])
    table, rejects = load_published(spark, "county_measures", {2021: y1, 2022: y2}, f"{folder}/table")
    assert dict(table.dtypes) == {"state_desc": "string", "location_name": "string", "year": "int", "measure": "string",
                                  "data_value": "double", "data_value_type": "string"}
    assert rejects.count() == 1
    found = {(r.file_year, r.column_name): tuple(r)[3:] for r in column_arrivals(table, "county_measures").collect()}
    assert len(found) == 10
    assert found[2021, "state_desc"] == (2, 2, "Ohio", "Utah") and found[2021, "location_name"] == (2, 1, "Allen", "Allen")
    assert found[2021, "data_value"] == (2, 1, None, None) and found[2022, "measure"] == (1, 1, "Sleep", "Sleep")
    assert table.where(F.col("year") == 2022).first().data_value == 12.0
