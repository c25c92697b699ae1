"""CLI entry point: ``python -m threadlake.llm JOB FOLDER [name=value ...]``, or ``--list``."""

from threadlake.__main__ import main
from threadlake.llm import jobs

if __name__ == "__main__":
    main(areas=[jobs])
