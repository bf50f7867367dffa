"""Entry point for ``python -m staylake`` and ``spark-submit``."""

import sys

from staylake.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
