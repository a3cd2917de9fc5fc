"""Run a corpus job: ``python -m countersign.llm JOB FOLDER``."""

from countersign import catalog, cli
from countersign.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=catalog.get_module_jobs(jobs))
