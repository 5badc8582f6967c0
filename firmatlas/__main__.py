"""CLI entry point for ``python -m firmatlas`` and spark-submit."""

from firmatlas.cli import main

if __name__ == "__main__":
    main()
