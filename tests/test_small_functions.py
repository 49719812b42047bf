"""Small column functions and the dropped-file scan."""

from __future__ import annotations

from ledgerline.functions import columns as C
from ledgerline.plans.reports import page, preview
from ledgerline.sources.files import scan_dropped_files


def test_text_helpers(spark):
    df = spark.createDataFrame([(1234567.0, 1, "  hotel stay ", "internal/a/b.pdf"),
                                (1250.0, 3, "x", "nofolder"), (-12.4, 0, "", "restricted/c")],
                               "v double, n int, t string, p string")
    rows = df.select(C.short_number("v").alias("s"), C.plural("n", "rate", "rates").alias("pl"),
                     C.capitalise("t").alias("cap"), C.first_word("t").alias("fw"),
                     C.path_prefix("p").alias("pp")).collect()
    assert [r.s for r in rows] == ["1.23M", "1.3K", "-12"]
    assert [r.pl for r in rows] == ["rate", "rates", "rate"]
    assert [r.fw for r in rows] == ["hotel", "x", ""]
    assert [r.pp for r in rows] == ["internal", "nofolder", "restricted"]
    assert rows[1].cap == "X"


def test_search_is_literal(spark):
    df = spark.createDataFrame([("50%_off",), ("50 off",), (None,)], "d string")
    assert [r.d for r in df.filter(C.text_match("%_", ["d"])).collect()] == ["50%_off"]
    assert df.filter(C.text_match("", ["d"])).count() == 3


def test_page_and_preview(spark):
    df = spark.range(1000).orderBy("id")
    assert [r.id for r in page(df, 10, 3).collect()] == [10, 11, 12]
    assert preview(df).count() == 200 and df.count() == 1000


def test_scan_dropped_files(spark, tmp_path):
    (tmp_path / "Manifest list.pdf").write_bytes(b"x" * 10)
    (tmp_path / "rates.xlsx").write_bytes(b"y" * 3)
    rows = {r.file_name: r for r in scan_dropped_files(spark, str(tmp_path)).collect()}
    assert rows["Manifest list.pdf"].size_bytes == 10 and rows["Manifest list.pdf"].mime_type == "application/pdf"
    assert rows["rates.xlsx"].size_bytes == 3


def test_command_line_lists_and_runs(spark, sf0001, tmp_path):
    from ledgerline.__main__ import job_names, main

    names = job_names()
    assert "aging_report" in names and "apply_payments_stream" in names and len(names) > 80
    out = tmp_path / "aging"
    assert main(["aging_report", sf0001, str(out), "--format", "json"]) == 0
    assert spark.read.json(str(out)).count() == 10
