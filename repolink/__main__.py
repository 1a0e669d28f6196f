"""CLI entry point for ``python -m repolink`` and spark-submit."""

import sys

from repolink.cli import main

if __name__ == "__main__":
    sys.exit(main())
