"""Entry point for `python -m storelens` and `spark-submit`."""

import sys

from storelens.cli import main

if __name__ == "__main__":
    sys.exit(main())
