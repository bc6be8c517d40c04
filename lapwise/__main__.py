"""CLI entry point for `python -m lapwise` and `spark-submit`."""

import sys

from lapwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
