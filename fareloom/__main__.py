"""Run a job with `python -m fareloom`, or by passing this file to spark-submit."""

import sys

from fareloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
