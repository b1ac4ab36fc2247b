"""Run a job with `python -m tillsight`, or by passing this file to `spark-submit`."""

import sys

from tillsight.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
