"""Folder runs over small extract files written by the test (made-up counts)."""

import os

import pytest
from pyspark.sql import functions as F

from equiscope import catalogue as K
from equiscope.plans import extract_runs as E
from equiscope.plans import reports as R

from helpers import same_rows

METROS = [(10180, "Abilene, TX"), (12060, "Atlanta-Sandy Springs, GA"), (47900, "Washington, DC-VA-MD")]


def _value(cbsa: int, cell: str) -> int:
    return 5 + (cbsa * 7 + sum(map(ord, cell)) * 13) % 400


def _cells(year: int) -> list[str]:
    return list(K.required_cells(year))


def _write(folder, name, header, rows, line_end="\n"):
    text = line_end.join([",".join(header)] + [",".join(r) for r in rows]) + line_end
    with open(os.path.join(folder, name), "w", newline="") as f:
        f.write(text)


def _rows(header, year, tweak=None):
    out = []
    for cbsa, name in METROS:
        vals = []
        for h in header:
            if h == "CBSA":
                vals.append(str(cbsa))
            elif h == "NAME":
                vals.append(f'"{name}"')
            else:
                vals.append(str(_value(cbsa + year, h)))
        out.append(vals)
    if tweak:
        tweak(header, out)
    return out


@pytest.fixture()
def folder(tmp_path):
    d = tmp_path / "extracts"
    d.mkdir()
    for year in (2007, 2008):
        header = ["CBSA", "NAME", *_cells(year)]
        _write(d, f"acs{year}_metros.csv", header, _rows(header, year))
    header = list(reversed(["CBSA", "NAME", *_cells(2009)]))
    _write(d, "acs2009_metros.csv", header, _rows(header, 2009), line_end="\r\n")

    def odd(header, rows):
        rows[0][header.index("B25007e3")] = "NA"
        rows[1][header.index("B17001e10")] = ""
        rows[2][header.index("B23001e6")] = "  " + rows[2][header.index("B23001e6")] + " "

    header = ["CBSA", "NAME", *_cells(2010), "B01003e1"]
    _write(d, "acs2010_metros.csv", header, _rows(header, 2010, odd))
    _write(d, "acs2010_states.csv", ["STATE", "NAME", "B01003e1"], [["27", '"Minnesota"', "5700000"]])
    _write(d, "acs2010_metros.csv.bak", ["CBSA", "NAME"], [["1", '"x"']])
    return str(d)


def _expected_panel(spark, years=(2007, 2008, 2009, 2010)):
    cols = list(K.ALL_CELLS)
    data = []
    for year in years:
        present = set(_cells(year))
        for cbsa, _ in METROS:
            vals = [float(_value(cbsa + year, c)) if c in present else None for c in cols]
            if year == 2010:
                vals[cols.index("B25007e3")] = None if cbsa == 10180 else vals[cols.index("B25007e3")]
                vals[cols.index("B17001e10")] = None if cbsa == 12060 else vals[cols.index("B17001e10")]
            data.append((year, cbsa, *vals))
    return spark.createDataFrame(data, "YEAR int, CBSA long, " + ", ".join(f"{c} double" for c in cols))


def test_scan_keeps_only_extract_names(spark, folder):
    names = sorted(r.file_name for r in E.scan_matching_files(spark, folder).collect())
    assert names == ["acs2007_metros.csv", "acs2008_metros.csv", "acs2009_metros.csv", "acs2010_metros.csv"]


def test_values_follow_each_files_header(spark, folder):
    vals = E.read_summary_csv(spark, folder)
    got = {(r.file_name, r.CBSA, r.COLUMN): r.VALUE for r in vals.collect()}
    assert got[("acs2009_metros.csv", 12060, "B18120e4")] == _value(12060 + 2009, "B18120e4")
    assert got[("acs2010_metros.csv", 10180, "B25007e3")] is None
    assert got[("acs2010_metros.csv", 12060, "B17001e10")] is None
    assert got[("acs2010_metros.csv", 47900, "B23001e6")] == _value(47900 + 2010, "B23001e6")
    assert ("acs2010_metros.csv", 47900, "B01003e1") in got
    assert not any(k[0].endswith((".bak", "states.csv")) for k in got)


def test_report_from_csv_equals_report_from_the_same_panel(spark, folder, tmp_path):
    out = str(tmp_path / "report")
    got = E.csv_equity_report(spark, folder, out).toPandas()
    want = R.equity_report(_expected_panel(spark), deduplicate=False).toPandas()
    same_rows(got, want)
    assert len([f for f in os.listdir(out) if f.endswith(".csv")]) == 1
    again = E.csv_equity_report(spark, folder, out).count()
    assert again == len(got)


def test_long_panel_has_no_rows_for_absent_cells(spark, folder, tmp_path):
    panel = E.load_year_panel(spark, folder, str(tmp_path / "panel")).toPandas()
    assert set(panel[panel.YEAR == 2007].CELL).isdisjoint({"B18120e4"})
    assert "B01003e1" not in set(panel.CELL)
    assert panel[(panel.YEAR == 2010) & (panel.CBSA == 10180) & (panel.CELL == "B25007e3")].VALUE.isna().all()
    assert set(panel.DATASET) == {"acs2007", "acs2008", "acs2009", "acs2010"}
    assert os.path.isdir(str(tmp_path / "panel" / "YEAR=2009"))


def test_union_years_fills_absent_columns(spark, folder):
    rows = E.union_years(spark, folder).toPandas()
    assert set(rows.YEAR) == {2008, 2009, 2010}
    assert rows[rows.YEAR == 2008].B18120e20.isna().all()
    assert rows[rows.YEAR == 2009].B18120e3.isna().all() and rows[rows.YEAR == 2009].B18120e4.notna().all()


def test_report_goes_on_without_bad_files(spark, tmp_path):
    folder, out, aside = tmp_path / "mixed", str(tmp_path / "report"), str(tmp_path / "aside")
    folder.mkdir()

    def write(name, year, drop=(), key="CBSA", change=None):
        header = [key if h == "CBSA" else h for h in ["CBSA", "NAME", *_cells(year)] if h not in drop]
        rows = _rows(["CBSA" if h == key else h for h in header], year, change)
        _write(folder, name, header, rows, line_end="\n\n")  # blank lines don't count

    def set_key(row, value):
        def change(header, rows):
            rows[row][header.index("CBSA")] = value
        return change

    write("acs2007_metros.csv", 2007)
    write("acs2009_metros.csv", 2009)
    good = E.csv_report_with_quarantine(spark, str(folder), out, aside).toPandas()
    assert set(good.YEAR) == {"2007", "2009"} and len(good) == 2 * 3 * 44
    write("acs2004_metros.csv", 2007)
    write("acsnew_metros.csv", 2009)
    write("acs2010_metros.csv", 2010, drop=["B17001e10"])
    write("acs2011_metros.csv", 2011, key="METRO")
    write("acs2012_metros.csv", 2012, change=set_key(1, " 10180 "))
    write("acs2013_metros.csv", 2013, change=set_key(2, "12.5"))
    write("acs2014_metros.csv", 2014, change=set_key(0, ""))
    write("acs2015_metros.csv.bak", 2015)
    same_rows(E.csv_report_with_quarantine(spark, str(folder), out, aside).toPandas(), good)
    listed = {r.file_name: r.REASON for r in spark.read.option("header", True).csv(aside).collect()}
    assert listed == {"acs2004_metros.csv": "bad year", "acsnew_metros.csv": "bad year", "acs2010_metros.csv": "missing cells",
                      "acs2011_metros.csv": "bad key", "acs2012_metros.csv": "bad key", "acs2013_metros.csv": "bad key", "acs2014_metros.csv": "bad key"}
    chosen = E.csv_report_with_quarantine(spark, str(folder), out, aside, pattern=r"^acs(2009|2015)_")
    assert {r.YEAR for r in chosen.select("YEAR").distinct().collect()} == {"2009", "2015"}
    assert E.csv_report_with_quarantine(spark, str(folder), out, aside, pattern="acs2004").isEmpty()
    assert E.csv_report_with_quarantine(spark, str(folder), out, aside, pattern="nothing").isEmpty()
    assert [r.file_name for r in E.scan_matching_files(spark, str(folder), None, "2015").collect()] == ["acs2015_metros.csv.bak"]
