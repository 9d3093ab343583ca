"""Tests for running the text jobs from the CLI."""

import inspect

from ratewright.cli import collect_jobs, main
from ratewright.llm import jobs
from ratewright.sources.store import Store


def test_jobs_require_only_spark_session_and_data_dir():
    for job in collect_jobs([jobs]).values():
        inspect.signature(job).bind("spark", "data_dir")


def test_output_is_stored_under_job_name(spark, small_dir, tmp_path):
    main(
        ["nearest_vectors", small_dir, "--output", str(tmp_path)], collect_jobs([jobs])
    )
    assert Store(spark, str(tmp_path)).latest("nearest_vectors").columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
