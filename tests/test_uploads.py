import datetime as dt
import os

from reviewlens.sources.uploads import read_upload_files, upload_quality

# CSV bodies made up for the tests.
GOLDEN = 'review,sentiment\n"He said ""good"", good",positive\n,negative\n"",negative\nbad plot,\n'
CRLF = 'review,sentiment\r\n"one, field",positive\r\n plain ,Positive\r\n'
QUOTED_LF = 'review,sentiment\n"two\nlines, one field",positive\n'
QUOTED_CRLF = 'review,sentiment\r\n"two\r\nlines",positive\r\n'
CRLF_GAPS = 'review,sentiment\r\nno label,\r\n,negative\r\n"quoted","positive"\r\n\r\n'
NO_FINAL_NEWLINE = 'review,sentiment\n"x",neg'
EXTRA_EMPTY_LINE = 'review,sentiment\nfine,negative\n\n'
HEADER_ONLY = 'review,sentiment\n'


def _land(folder, bodies):
    for key, body in bodies.items():
        d = os.path.join(folder, f"upload_id={key}")
        os.makedirs(d)
        with open(os.path.join(d, "part.csv"), "w", newline="") as f:
            f.write(body)


def _records(spark, folder):
    df = read_upload_files(spark, folder, partitioned=True)
    return sorted((r.upload_id, r.record_no, r.review, r.sentiment) for r in df.collect())


def test_csv_records_golden(spark, scratch_dir):
    _land(scratch_dir, {1: GOLDEN})
    assert _records(spark, scratch_dir) == [
        (1, 1, 'He said "good", good', "positive"), (1, 2, None, "negative"),
        (1, 3, None, "negative"), (1, 4, "bad plot", None)]


def test_csv_line_ends_and_edges(spark, scratch_dir):
    _land(scratch_dir, {2: CRLF, 3: NO_FINAL_NEWLINE, 4: EXTRA_EMPTY_LINE, 5: HEADER_ONLY, 6: QUOTED_LF})
    assert _records(spark, scratch_dir) == [
        (2, 1, "one, field", "positive"), (2, 2, " plain ", "Positive"),
        (3, 1, "x", "neg"), (4, 1, "fine", "negative"), (6, 1, "two\nlines, one field", "positive")]


def test_crlf_inside_quotes_is_kept(spark, scratch_dir):
    _land(scratch_dir, {8: QUOTED_CRLF, 9: CRLF_GAPS})
    assert _records(spark, scratch_dir) == [
        (8, 1, "two\r\nlines", "positive"),
        (9, 1, "no label", None), (9, 2, None, "negative"), (9, 3, "quoted", "positive")]


def test_record_numbers_follow_file_order(spark, scratch_dir):
    body = "review,sentiment\n" + "".join(f"r{i},positive\n" for i in range(1, 301))
    _land(scratch_dir, {7: body})
    recs = _records(spark, scratch_dir)
    assert [(n, r) for _, n, r, _ in recs] == [(i, f"r{i}") for i in range(1, 301)]


def test_nested_folders_are_read(spark, scratch_dir):
    nested = os.path.join(scratch_dir, "partner", "2024-01-01")
    os.makedirs(nested)
    with open(os.path.join(nested, "batch_00001.csv"), "w", newline="") as f:
        f.write(GOLDEN)
    assert read_upload_files(spark, scratch_dir, record_numbers=False).count() == 4


def test_upload_quality_flags_retries(spark, scratch_dir):
    t = dt.datetime(2024, 1, 1)
    uploads = spark.createDataFrame([
        (1, "p/2024-01-01/batch_00001.csv", t, GOLDEN),
        (2, "p/2024-01-01/batch_00001.csv", t + dt.timedelta(hours=1), GOLDEN),
        (3, "p/2024-01-02/batch_00002.csv", t, GOLDEN),
        (4, "p/2024-01-03/batch_00003.csv", t, HEADER_ONLY),
    ], "upload_id bigint, file_name string, uploaded_at timestamp, body string")
    _land(scratch_dir, {1: GOLDEN, 2: GOLDEN, 3: GOLDEN, 4: HEADER_ONLY})
    records = read_upload_files(spark, scratch_dir, partitioned=True)
    got = {r.upload_id: tuple(r)[2:] for r in upload_quality(records, uploads).collect()}
    assert got[1] == (4, 2, 1, 0, False)
    assert got[2] == (4, 2, 1, 0, True)
    assert got[3][-1] is False
    assert got[4] == (0, 0, 0, 0, False)


def test_many_folders_are_listed_in_few_tasks(spark, scratch_dir):
    _land(scratch_dir, dict.fromkeys(range(60), GOLDEN))
    context = spark.sparkContext
    context.setJobGroup("listing", "read 60 folders")
    assert read_upload_files(spark, scratch_dir, record_numbers=False).count() == 240
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(k) for job in tracker.getJobIdsForGroup("listing") for k in tracker.getJobInfo(job).stageIds]
    assert max(stage.numTasks for stage in stages if stage) <= 3 * context.defaultParallelism
