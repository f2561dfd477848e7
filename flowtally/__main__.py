"""Entry point for ``python -m flowtally`` and for ``spark-submit``."""

import sys

from flowtally.cli import main

if __name__ == "__main__":
    sys.exit(main())
