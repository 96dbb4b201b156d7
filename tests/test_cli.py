"""The command-line runner."""

from __future__ import annotations

import datetime as dt

from hearthbook.__main__ import main, parse_value


def test_parameters_are_typed():
    assert parse_value("2018") == 2018
    assert parse_value("2018-03-31") == dt.date(2018, 3, 31)
    assert parse_value("[('saving_amount', False)]") == [("saving_amount", False)]
    assert parse_value("both") == "both"


def test_runs_a_job_into_a_new_folder(spark, sf001, scratch_dir):
    target = scratch_dir + "/caption"
    main(["caption_savings_period", sf001, "start=2018-02-01", "end=2018-02-28", "--out", target])
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 1 and rows[0]["caption"].endswith(" Households saved")
