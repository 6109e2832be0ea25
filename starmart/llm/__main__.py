"""Entry point for ``python -m starmart.llm`` and for spark-submit."""

import sys

from starmart.llm.cli import main

if __name__ == "__main__":
    sys.exit(main())
