"""Helpers to measure shuffle writes on synthetic ratings, simulating a cluster with more partitions than cores."""

from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import numpy as np
from pyspark import SparkContext

from tests import sample_tables

N_RATINGS = 40_000


def write_ratings(output_dir: Path, n_users: int = 300, n_items: int = 200) -> str:
    """Write random ratings spanning six years, along with the matching movies table."""
    rng = np.random.default_rng(1)
    samples = rng.integers(0, [n_users, n_items, 11, 6], (N_RATINGS, 4)).tolist()
    ratings = [
        (n, *ids, half_stars / 2, datetime(2010 + year, 1, 2))
        for n, (*ids, half_stars, year) in enumerate(samples)
    ]
    movies = [
        (item, f"Title ({1990 + item % 2})", "A|B" if item % 3 else "B")
        for item in range(n_items)
    ]
    return sample_tables.write(
        output_dir, ratings=ratings, probe_ratings=ratings[:200], movies=movies
    )


def measure_shuffle_bytes_per_rating(spark, job: Callable) -> float:
    """Run ``job`` with automatic broadcast joins disabled and return the shuffle bytes written per rating."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            try:
                sizes[file] = file.stat().st_size
            except FileNotFoundError:
                continue
        return sizes

    existing_files = get_shuffle_file_sizes()
    with patch.object(SparkContext, "defaultParallelism", 2):
        job(session)
    return (
        sum(
            size
            for file, size in get_shuffle_file_sizes().items()
            if file not in existing_files
        )
        / N_RATINGS
    )
