"""Entry point for `python -m keelwatch` and for `spark-submit`."""

import sys

from keelwatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
