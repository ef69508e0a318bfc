"""`python -m tierwatch.llm JOB DATA_DIR` runs a corpus job."""

from tierwatch.catalog import discover_jobs
from tierwatch.cli import main

if __name__ == "__main__":
    main(jobs=discover_jobs("tierwatch.llm"))
