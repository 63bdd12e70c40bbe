from pyspark.sql import functions as F

from aerotide.session import SESSION_SETTINGS, configure, materialize, new_work_dir, shared_dir
from aerotide.sources.tables import read_table


def test_configure_sets_utc_and_adaptive(spark):
    configure(spark)
    for key, value in SESSION_SETTINGS.items():
        assert spark.conf.get(key) == value


def test_work_dirs_live_under_the_shared_folder(spark):
    root = shared_dir(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a.startswith(root.rstrip("/")) and b.startswith(root.rstrip("/")) and a != b


def test_materialize_cuts_lineage_and_keeps_rows(spark, small_dir):
    df = read_table(spark, small_dir, "air_quality_metrics").groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    kept = materialize(df)
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "Scan parquet" not in plan
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, df.collect()))
    assert not df.is_cached
