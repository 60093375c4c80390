"""Entry point for `python -m firmrisk` and `spark-submit`."""

import sys

from firmrisk.cli import main

if __name__ == "__main__":
    sys.exit(main())
