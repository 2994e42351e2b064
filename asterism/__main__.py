"""CLI entry point for ``python -m asterism`` and ``spark-submit``."""

from asterism.cli import main

if __name__ == "__main__":
    main()
