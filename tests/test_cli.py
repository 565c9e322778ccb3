"""The command-line runner."""

from fraudlens.__main__ import main
from fraudlens.plans.catalog import jobs

from .conftest import data_dir


def test_lists_every_job(capsys):
    main(["--list"])
    listed = [line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert listed == sorted(jobs())


def test_writes_a_result(spark, scratch):
    out = f"{scratch}/summary"
    main(["fraud_summary", data_dir("sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == jobs()["fraud_summary"](spark, data_dir("sf0.001")).count()
