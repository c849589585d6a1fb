"""Session helpers: required settings are applied, and lineage cuts go to the configured folder."""

import os

from stayledger.session import REQUIRED_CONF, checkpoint_dir, configure, stage, work_folder


def test_configure_applies_required_settings(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Lisbon")
    configure(spark)
    for key, value in REQUIRED_CONF.items():
        assert spark.conf.get(key) == value


def test_work_folders_live_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = work_folder(spark, "job"), work_folder(spark, "job")
    assert a != b and a.startswith(base.rstrip("/")) and b.startswith(base.rstrip("/"))


def test_stage_round_trips(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    path = work_folder(spark, "stage-test")
    back = stage(df, path)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    assert os.path.isdir(path.replace("file:", "")) or path.startswith(("hdfs:", "s3"))


def test_tables_with_small_files_but_large_rows_are_not_broadcast(spark):
    configure(spark)
    path = work_folder(spark, "wide-rows")
    spark.range(100_000).selectExpr("cast(id as string) k", "repeat('text ', 40) v").coalesce(1).write.parquet(path)
    on_disk = sum(os.path.getsize(f"{at}/{name}") for at, _, names in os.walk(path.replace("file:", "")) for name in names)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", 2 * on_disk)
    try:
        rows = spark.read.parquet(path)
        plan = rows.join(rows.withColumnRenamed("v", "w"), "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
