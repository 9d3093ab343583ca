"""Tests for the command-line interface."""

import pytest

from ratewright.cli import find_jobs, main
from ratewright.sources.store import Store


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())


def test_output_is_stored_under_job_name(spark, odd_dir, tmp_path):
    main(["sample_n", odd_dir, "--size", "7", "--output", str(tmp_path)])
    assert Store(spark, str(tmp_path)).latest("sample_n").count() == 7
