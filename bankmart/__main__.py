"""CLI entry point for ``python -m bankmart`` and ``spark-submit``."""

from bankmart.cli import main

if __name__ == "__main__":
    main()
