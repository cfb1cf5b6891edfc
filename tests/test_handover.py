"""Tables handed over between jobs: sorted text, published versions, the maintained panel, decoded designs."""

from __future__ import annotations

import glob
import math

from pyspark.sql import functions as F
from churnscope.operators import features as fe
from churnscope.plans import panel_jobs
from churnscope.schema import PERIOD, ROW_ID
from churnscope.sources.delimited import read_text, write_sorted_text

# Invented values that delimited text often spoils.
ODD = [
    None, "", " ", "  two  ", "\t", "a,b", 'say "x"', '"', "\\", "\\N", "\\n", "\\\\b", "line\nbreak", "cr\rlf\r\n", "\0", " \u0085﻿", "NULL",
    "null", "#", "'", "名前, \U0001f600", "é", "\\c,", "1",
]
NUMBERS = [None, 0.1, 1 / 3, -0.0, 1e300, 5e-324, math.inf, -math.inf, math.nan, 123456789.123456789]


def _odd_rows():
    return [(i, ODD[i % len(ODD)], NUMBERS[i % len(NUMBERS)], None if i % 3 else i, ODD[-1 - i % len(ODD)]) for i in range(240)]


def _same(value):
    return (type(value), repr(value))


def test_text_gives_every_value_back(spark, tmp_path):
    schema = "id long, words string, number double, whole int, `other words` string"
    df = spark.createDataFrame(_odd_rows(), schema)
    write_sorted_text(df, str(tmp_path / "text"), ["words", "id"])
    got = read_text(spark, str(tmp_path / "text"), df.schema)
    assert got.schema == df.schema
    by_id = {r["id"]: r for r in got.collect()}
    assert len(by_id) == 240 == got.count()
    for row in df.collect():
        assert [_same(v) for v in by_id[row["id"]]] == [_same(v) for v in row]
    assert read_text(spark, str(tmp_path / "text"), df.schema).select("number").count() == 240


def _lines(folder: str) -> list[str]:
    files = [open(f, encoding="utf-8", newline="").read().split("\n")[:-1] for f in sorted(glob.glob(f"{folder}/part-*"))]
    assert len({lines[0] for lines in files}) == 1
    return [line for lines in files for line in lines[1:]]


def test_exported_panel_equals_the_imputed_one(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = {r[ROW_ID]: r.asDict() for r in panel_jobs.export_survival_panel(spark, folder).collect()}
    panel = panel_jobs.imputed_survival_panel(spark, folder).collect()
    assert len(got) == len(panel)
    for row in panel:
        expected = row.asDict() | {"total_premium": row["log_total_premium"]}
        del expected["log_total_premium"], expected["initial_price"]
        assert got[row[ROW_ID]] == expected


def test_whole_design_is_decoded(spark, data_root):
    panel = panel_jobs.imputed_survival_panel(spark, f"{data_root}/sf0.001")
    rows, _, record = fe.recorded_design(panel)
    both = fe.decode_design(rows, record).alias("d").join(panel.alias("p"), ROW_ID)
    base = F.when(F.col("p.fuel_type") != "anders", F.col("p.fuel_type"))  # a base level has no dummy
    same = F.col("decoded_fuel_type").eqNullSafe(base) & F.col(f"decoded_{PERIOD}").eqNullSafe(F.col(f"p.{PERIOD}"))
    same &= F.col("d.customer_age").eqNullSafe(F.col("p.customer_age").cast("double"))
    assert both.where(~same).isEmpty()
