"""Entry point for `python -m skyledger.llm` and `spark-submit`."""

import sys

from skyledger.llm.commands import main

if __name__ == "__main__":
    sys.exit(main())
