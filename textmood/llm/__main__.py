"""CLI entry point: ``python -m textmood.llm JOB DATA_DIR [options]``."""

from textmood.cli import main
from textmood.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
