"""Entry point for ``python -m airloom`` and for ``spark-submit``."""

import sys

from airloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
