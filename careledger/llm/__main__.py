"""CLI entry point for corpus jobs: ``python -m careledger.llm JOB SOURCE [options]``."""

from careledger.catalog import get_module_jobs
from careledger.cli import main
from careledger.llm import queries

if __name__ == "__main__":
    main(catalog=get_module_jobs(queries))
