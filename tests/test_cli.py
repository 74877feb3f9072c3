import os

from crossfold.__main__ import main


def test_run_writes_the_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "monthly")
    assert main(["run", "monthly_volume_by_product_state", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
