"""Entry point for ``python -m metermill`` and for ``spark-submit``."""

import sys

from metermill.cli import main

if __name__ == "__main__":
    sys.exit(main())
