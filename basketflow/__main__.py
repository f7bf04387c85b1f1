"""CLI entry point for `python -m basketflow` and `spark-submit`."""

import sys

from basketflow.command_line import main

if __name__ == "__main__":
    sys.exit(main())
