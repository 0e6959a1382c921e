import os

from reviewlens.cli import main
from reviewlens.sources.storage import model_uri, table_uri
from tests.learning import corpus


def test_batch_job_writes_tables_and_models(spark, scratch_dir):
    inp, out = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    os.makedirs(os.path.join(inp, "partner"))
    body = "review,sentiment\n" + "".join(f'"{text}",{label}\n' for _, text, label in corpus(80, 2))
    with open(os.path.join(inp, "partner", "batch_00001.csv"), "w", newline="") as f:
        f.write(body)
    assert main([inp, out, "--classifiers", "NaiveBayes"], spark) == 0
    for table in ("HTFfeaturizedData", "TFIDFfeaturizedData", "W2VfeaturizedData"):
        assert spark.read.parquet(table_uri(out, table)).count() == 80
        assert os.path.isdir(model_uri(out, "NaiveBayes", table))
    # A rerun replaces the earlier output.
    assert main([inp, out, "--classifiers", "NaiveBayes"], spark) == 0
    assert spark.read.parquet(table_uri(out, "HTFfeaturizedData")).count() == 80
