"""The bucketed upsert: rows replaced by key, new rows inserted, other buckets' files untouched."""

from __future__ import annotations

import os

from regimeframe.sources.tables import bucket_of, read_bucketed, upsert


def bucket_files(path):
    out = {}
    for name in sorted(os.listdir(path)):
        if name.startswith("bucket="):
            folder = os.path.join(path, name)
            out[name] = sorted((f, os.path.getmtime(os.path.join(folder, f))) for f in os.listdir(folder))
    return out


def test_upsert_replaces_inserts_and_leaves_other_buckets(spark, scratch):
    table = os.path.join(scratch, "table")
    rows = [(e, m, float(e * 100 + m)) for e in range(1, 9) for m in range(3)]
    schema = "entity_id bigint, month int, value double"
    upsert(spark, table, spark.createDataFrame(rows, schema), ["entity_id", "month"], "entity_id", buckets=4)
    before = bucket_files(table)

    changes = spark.createDataFrame([(3, 1, -1.0), (3, 7, -2.0)], schema)
    touched = changes.select(bucket_of("entity_id", 4).alias("b")).distinct().first().b
    upsert(spark, table, changes, ["entity_id", "month"], "entity_id", buckets=4)

    got = {(r.entity_id, r.month): r.value for r in read_bucketed(spark, table, changes.schema).collect()}
    expected = {(e, m): v for e, m, v in rows}
    expected[(3, 1)] = -1.0
    expected[(3, 7)] = -2.0
    assert got == expected
    after = bucket_files(table)
    for name, files in before.items():
        if name != f"bucket={touched}":
            assert after[name] == files, name


def test_empty_and_missing_tables_read_as_empty(spark, scratch):
    table = os.path.join(scratch, "empty")
    upsert(spark, table, spark.createDataFrame([], "entity_id bigint, value double"), ["entity_id"], "entity_id")
    schema = spark.createDataFrame([], "entity_id bigint, value double").schema
    assert read_bucketed(spark, table, schema).collect() == []
    assert read_bucketed(spark, os.path.join(scratch, "missing"), schema).collect() == []
