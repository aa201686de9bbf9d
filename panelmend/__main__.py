"""Entry point for `python -m panelmend` and for `spark-submit`."""

import sys

from panelmend.cli import main

if __name__ == "__main__":
    sys.exit(main())
