"""Lasting feed tables: ingest in several calls, upkeep with stops, loads visible in both stores or in neither."""

import uuid

import pytest
from pyspark.sql import functions as F

from aerotide.operators import flatten
from aerotide.plans import feeds, upkeep


def fresh():
    return f"test_feeds_{uuid.uuid4().hex[:8]}"


@pytest.mark.parametrize("by_load", [False, True])
def test_stopped_moves(spark, by_load):
    rows = spark.range(60).select(
        F.expr("timestamp'2025-01-01' + make_interval(0, 0, 0, cast(id % 40 as int))").alias("event_time"),
        F.expr("cast(id as double)").alias("value"), F.expr("if(id % 3 = 0, '', concat('c', id % 3))").alias("city"), F.lit("w").alias("domain"),
        *([F.expr("concat('l', id % 2)").alias("load_id")] if by_load else []))
    parts = ["city", "domain"] + ["load_id"] * by_load
    for step in ("planned", "noted", "archived", "replaced", "dropped"):
        live, archive = f"live_{fresh()}", f"archive_{fresh()}"
        for name, content in ((live, rows), (archive, rows.limit(0))):
            content.write.partitionBy(*parts).saveAsTable(name)

        def stop(done):
            if done == step:
                raise feeds.Stopped(step)

        with pytest.raises(feeds.Stopped):
            upkeep.compact_lake(spark, live, archive, "2025-01-10", after_step=stop)
        assert sorted(r.value for r in upkeep.lake_view(spark, live, archive, "2025-01-10").collect()) == list(range(60)) or step in ("planned", "noted")
        for cutoff in ("2025-01-20", "2025-01-20", "2025-03-01"):  # the repeat may have another cutoff
            upkeep.compact_lake(spark, live, archive, cutoff)
            split = {name: sorted(r.value for r in spark.table(name).collect()) for name in (live, archive)}
            old = [v for v in range(60) if v % 40 < (19 if cutoff < "2025-02" else 40)]
            assert split == {archive: old, live: sorted(set(range(60)) - set(old))}


def test_rows_that_arrive_during_a_stopped_move(spark):
    rows = spark.sql("select timestamp'2025-01-01' event_time, 1.0 value, 'c' city, 'w' domain")
    live, archive = f"live_{fresh()}", f"archive_{fresh()}"
    for name, content in ((live, rows), (archive, rows.limit(0))):
        content.write.partitionBy("city", "domain").saveAsTable(name)

    def stop(step):
        if step == "noted":
            raise feeds.Stopped(step)

    with pytest.raises(feeds.Stopped):
        upkeep.compact_lake(spark, live, archive, "2025-02-01", after_step=stop)
    rows.unionByName(rows).write.insertInto(live)
    with pytest.raises(RuntimeError, match="gained rows"):
        upkeep.compact_lake(spark, live, archive, "2025-02-01")
    assert spark.table(live).count() == 3
