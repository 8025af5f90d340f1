"""The command line: ``python -m reelpulse.llm JOB --data FOLDER``."""

from reelpulse import cli
from reelpulse.registry import discover_jobs

if __name__ == "__main__":
    raise SystemExit(cli.main(jobs=discover_jobs(["reelpulse.llm.jobs"])))
