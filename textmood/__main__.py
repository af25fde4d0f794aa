"""Entry point for ``python -m textmood`` and ``spark-submit``."""

from textmood.cli import main

if __name__ == "__main__":
    main()
