"""CLI entry point: ``python -m barloom``, or ``spark-submit barloom/__main__.py`` if installed."""

import sys

from barloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
