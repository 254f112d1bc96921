"""The command line runs the ETL, analysis and named-query jobs end to end."""

from __future__ import annotations

import os

from ovenworks.__main__ import main


def test_etl_then_analysis_then_query(spark, data_dir, scratch_dir, capsys):
    out = os.path.join(scratch_dir, "stored")
    assert main(["etl", "--input", data_dir, "--output", out]) == 0
    printed = capsys.readouterr().out
    assert "profile of the raw order lines" in printed and "preview:" in printed
    assert os.path.isdir(os.path.join(out, "year=2015"))
    assert main(["analysis", "--input", out]) == 0
    assert "revenue_by_category" in capsys.readouterr().out
    assert main(["query", "busiest_days", "--input", data_dir, "--limit", "3"]) == 0
    from_raw = capsys.readouterr().out
    assert "order_date" in from_raw
    assert main(["query", "busiest_days", "--stored", out, "--limit", "3"]) == 0
    assert capsys.readouterr().out == from_raw


def test_incremental_twice_changes_nothing(spark, data_dir, scratch_dir, capsys):
    root = os.path.join(scratch_dir, "load")
    assert main(["incremental", "--input", data_dir, "--root", root]) == 0
    first = capsys.readouterr().out
    assert main(["incremental", "--input", data_dir, "--root", root]) == 0
    assert capsys.readouterr().out == first
