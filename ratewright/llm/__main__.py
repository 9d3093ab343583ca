"""Command-line interface: ``python -m ratewright.llm JOB DATA_DIR [options]``."""

from ratewright.cli import collect_jobs, main
from ratewright.llm import jobs

if __name__ == "__main__":
    main(jobs=collect_jobs([jobs]))
