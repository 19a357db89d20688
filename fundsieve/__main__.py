"""Entry point for ``python -m fundsieve`` and for ``spark-submit``."""

import sys

from fundsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
