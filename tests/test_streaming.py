import datetime as dt
import os

import pytest

from reviewlens.operators import profiling as P
from reviewlens.plans import upsert
from reviewlens.sources.storage import committed_versions, read_latest_version, version_path
from reviewlens.sources.uploads import read_upload_files
from reviewlens.streaming import feed_streams as S
from tests.feeds import ROWS, SCHEMA

# Extra made-up reviews arriving in a later file, one of them re-delivered.
LATER = [
    (6, 10, "app", dt.datetime(2024, 5, 1), dt.datetime(2024, 5, 2), "lovely\nfilm", "positive"),
    ROWS[4],
]


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def _run_twice(spark, scratch, start, read=lambda spark, out: spark.read.parquet(out)):
    landing, out, ckpt = (os.path.join(scratch, x) for x in ("landing", "out", "ckpt"))
    for name, rows in (("a", ROWS), ("b", LATER)):
        _land(spark, landing, name, rows)
        q = start(S.feed_stream(spark, f"{landing}/*", max_files_per_trigger=1), out, ckpt)
        q.awaitTermination()
        q.stop()
    return read(spark, out)


def test_feed_to_table_keeps_each_review_once_across_restarts(spark, scratch_dir):
    table = _run_twice(spark, scratch_dir, S.feed_to_table)
    expected = spark.createDataFrame(ROWS + LATER, SCHEMA).distinct()
    assert table.count() == 6
    assert table.exceptAll(expected).count() == 0 and expected.exceptAll(table).count() == 0


def test_running_class_counts_equal_batch_counts(spark, scratch_dir):
    table = _run_twice(spark, scratch_dir, S.class_counts, read_latest_version)
    batch = P.class_balance(spark.createDataFrame(ROWS + LATER, SCHEMA))
    assert sorted(map(repr, table.collect())) == sorted(map(repr, batch.collect()))


def test_running_null_profile_equals_batch(spark, scratch_dir):
    table = _run_twice(spark, scratch_dir, S.null_profile, read_latest_version)
    batch = P.null_profile(spark.createDataFrame(ROWS + LATER, SCHEMA))
    got = sorted((r.Column_Name, r.Null_Values_Count, round(r.Null_Value_Percent, 9)) for r in table.collect())
    exp = sorted((r.Column_Name, r.Null_Values_Count, round(r.Null_Value_Percent, 9)) for r in batch.collect())
    assert got == exp


def test_upload_stream_equals_batch_read(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    bodies = {1: "review,sentiment\na,positive\n\"b\nc\",negative\n", 2: "review,sentiment\n",
              3: "review,sentiment\nd,\n"}
    for phase in ((1, 2), (3,)):
        for k in phase:
            d = os.path.join(landing, f"upload_id={k}")
            os.makedirs(d)
            with open(os.path.join(d, "part.csv"), "w", newline="") as f:
                f.write(bodies[k])
        q = S.ingest_uploads(S.upload_stream(spark, f"{landing}/*", max_files_per_trigger=1), out, ckpt)
        q.awaitTermination()
        q.stop()
    streamed = sorted((r.record_no, r.review, r.sentiment) for r in spark.read.parquet(out).collect())
    batch = sorted((r.record_no, r.review, r.sentiment) for r in read_upload_files(spark, landing).collect())
    assert streamed == batch == [(1, "a", "positive"), (1, "d", None), (2, "b\nc", "negative")]


def test_upsert_resumes_without_loss_or_duplicates(spark, scratch_dir):
    batches = [spark.createDataFrame(ROWS[:3], SCHEMA), spark.createDataFrame(ROWS[3:], SCHEMA),
               spark.createDataFrame(LATER, SCHEMA)]
    root = os.path.join(scratch_dir, "table")
    upsert.apply_batches(spark, root, batches[:2])
    assert upsert.latest_version(spark, root) == 2
    resumed = upsert.apply_batches(spark, root, batches)
    once = upsert.apply_batches(spark, os.path.join(scratch_dir, "other"), [spark.createDataFrame(ROWS + LATER, SCHEMA)])
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, once.collect()))
    recut = os.path.join(scratch_dir, "recut")
    ordered = sorted(ROWS + LATER, key=lambda row: row[4])
    upsert.apply_batches(spark, recut, [spark.createDataFrame(ordered[:2], SCHEMA)])
    upsert.apply_batches(spark, recut, [spark.createDataFrame(ordered, SCHEMA)])
    assert sorted(map(tuple, upsert.current(spark, recut).collect())) == sorted(map(tuple, once.collect()))
    ids = [r.review_id for r in resumed.collect()]
    assert sorted(ids) == [1, 3, 5, 6]


def test_unfinished_version_is_not_read(spark, scratch_dir):
    root = os.path.join(scratch_dir, "totals")
    with pytest.raises(FileNotFoundError):
        read_latest_version(spark, root)
    for n in (1, 2):
        spark.range(n).write.parquet(version_path(root, n))
    os.makedirs(version_path(root, 3))
    assert committed_versions(spark, root) == [1, 2] and read_latest_version(spark, root).count() == 2


def test_upsert_writes_only_the_rows_of_a_batch_until_it_compacts(spark, scratch_dir):
    root = os.path.join(scratch_dir, "table")
    late = [(1, 10, "web", ROWS[0][3], dt.datetime(2024, 5, k), text, "negative") for k, text in enumerate(["dull", "poor film", "bad film"], 1)]
    batches = [spark.createDataFrame(rows, SCHEMA) for rows in (ROWS, late[:1], late[1:2], late[2:])]
    merged = upsert.apply_batches(spark, root, batches, compact_after=3)
    written = [spark.read.parquet(version_path(os.path.join(root, "delta"), n)).count() for n in (1, 2, 3, 4)]
    assert written == [3, 1, 1, 1] and committed_versions(spark, os.path.join(root, "base")) == [3]
    rows = {r.review_id: r for r in merged.collect()}
    expected = upsert.feature_rows(batches[3]).first()
    assert sorted(rows) == [1, 3, 5] and rows[1].sentiment == "negative" and rows[1].buckets == expected.buckets


def test_windowed_counts_keep_latest_per_window(spark, scratch_dir):
    landing, out, ckpt = (os.path.join(scratch_dir, x) for x in ("landing", "out", "ckpt"))
    for name, rows in (("a", ROWS), ("b", LATER)):
        _land(spark, landing, name, rows)
        q = S.windowed_class_counts(S.feed_stream(spark, f"{landing}/*", max_files_per_trigger=1), out, ckpt)
        q.awaitTermination()
        q.stop()
    got = {(str(r.window_start.date()), r.sentiment): r["count"] for r in S.read_window_counts(spark, out).collect()}
    assert got == {("2024-03-05", "positive"): 1, ("2024-03-05", "negative"): 1, ("2024-04-01", "Positive"): 1,
                   ("2024-04-01", None): 1, ("2024-04-01", "negative"): 1, ("2024-05-01", "positive"): 1}


def test_feed_to_table_with_rocksdb_state(spark, scratch_dir):
    previous = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    S.use_rocksdb_state(spark)
    try:
        table = _run_twice(spark, scratch_dir, S.feed_to_table)
        assert sorted(r.review_id for r in table.collect()) == [1, 2, 3, 4, 5, 6]
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", previous)
