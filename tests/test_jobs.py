import os
import tempfile

from tessera import jobs


def test_runner_writes_a_job_result(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="job-"), "stats")
    jobs.main(["combined_tier_stats", sf001, out, "--format", "csv"])
    back = spark.read.option("header", True).csv(out)
    assert back.count() == 23 and back.columns == ["priority", "males", "females", "total"]
