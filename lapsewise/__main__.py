"""Entry point for ``python -m lapsewise``. This file can also be passed to ``spark-submit``."""

import sys

from lapsewise.cli import main

if __name__ == "__main__":
    sys.exit(main())
