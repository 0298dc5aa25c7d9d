"""Snapshots, the stored upsert table and the streaming jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from riverscore.operators.deliveries import current_readings
from riverscore.sources import versioned
from riverscore.sources.snapshots import read_snapshot, write_snapshot
from riverscore.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_snapshot_replaced_whole_and_partial_commit_invisible(spark, scratch):
    a = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    b = spark.createDataFrame([(3, "c")], "k int, v string")
    write_snapshot(spark, scratch, "t", a)
    assert rows(read_snapshot(spark, scratch, "t", a.schema)) == [(1, "a"), (2, "b")]
    write_snapshot(spark, scratch, "t", b)
    assert rows(read_snapshot(spark, scratch, "t", a.schema)) == [(3, "c")]
    # A run stopped after writing data but before its manifest leaves the table as it was.
    a.write.parquet(f"{scratch}/t/data/seq=9/attempt=astopped")
    assert rows(read_snapshot(spark, scratch, "t", a.schema)) == [(3, "c")]


def _stream_folder(spark, data_root, scratch, waves):
    """A data folder whose observations arrive as several files, in waves."""
    src = f"{data_root}/sf0.001"
    for name in ("monitoring_sites", "determinands", "seasonal_limits", "sample_exclusions"):
        read_table(spark, src, name).write.parquet(f"{scratch}/data/{name}.parquet")
    obs = read_table(spark, src, "observations").withColumn("_w", F.pmod(F.hash("site", "time", "received_at"), F.lit(waves)))
    return f"{scratch}/data", [obs.where(F.col("_w") == i).drop("_w") for i in range(waves)]


def test_hot_reading_merge_and_audit_equal_brute_force(spark):
    import random

    from riverscore import schemas
    from riverscore.operators.deliveries import DELIVERY_COLUMNS, duplicate_readings

    # Made-up delivery log: one reading delivered 600 times (repeats and corrections,
    # spread over many input partitions) beside a few ordinary readings, NULL sample ids
    # and NULL values.
    rnd = random.Random(7)
    t0 = dt.datetime(2016, 3, 1, 9, 0)
    rows = []
    for _ in range(600):
        received = t0 + dt.timedelta(days=rnd.randrange(40))
        # Equal key and received_at are copies: derive the payload from the delivery time.
        value = None if received.day % 7 == 0 else f"{received.day}.5"
        rows.append(("HOT", t0, "pH", value, "600", None, "P1", None, received))
    for k in range(5):
        for r in range(k + 1):
            rows.append((f"S{k}", t0, "Nitrate", f"{k}.{r}", "600", None, "P1", f"id{k}", t0 + dt.timedelta(days=r)))
    df = spark.createDataFrame(rows, schemas.OBSERVATIONS).select(*DELIVERY_COLUMNS).repartition(13)

    latest = {}
    for row in rows:
        key = (row[0], row[1], row[2], row[6], row[7])
        if key not in latest or row[8] > latest[key][8]:
            latest[key] = row
    got = sorted((tuple(r) for r in current_readings(df).collect()), key=repr)
    assert got == sorted(latest.values(), key=repr)

    audit = {(r["site"], r["measurement"]): r for r in duplicate_readings(df).collect()}
    hot = [r for r in rows if r[0] == "HOT"]
    assert audit[("HOT", "pH")]["n_deliveries"] == 600
    assert audit[("HOT", "pH")]["n_distinct_rows"] == len(set(hot))
    assert audit[("HOT", "pH")]["n_values"] == len({r[3] for r in hot})
    assert audit[("HOT", "pH")]["first_received"] == min(r[8] for r in hot)
    assert ("S0", "Nitrate") not in audit
    assert audit[("S4", "Nitrate")]["n_deliveries"] == 5
