"""CLI entry point: ``python -m dwellmap`` or ``spark-submit dwellmap/__main__.py``."""

from dwellmap.cli import main

if __name__ == "__main__":
    main()
