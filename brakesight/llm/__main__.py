"""Command-line entry point: ``python -m brakesight.llm JOB DATA_DIR [option=value ...]``."""

from brakesight.cli import discover_jobs, main
from brakesight.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))
