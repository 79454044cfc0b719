"""CLI entry point for ``python -m tellermart`` and spark-submit."""

from tellermart.cli import main

if __name__ == "__main__":
    main()
