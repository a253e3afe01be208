"""CLI entry point for ``python -m millrace`` and ``spark-submit``."""

import signal
import sys

from millrace.cli import main

if __name__ == "__main__":
    # Handle a scheduler's SIGTERM like Ctrl-C so the worker can log its shutdown.
    signal.signal(signal.SIGTERM, signal.default_int_handler)
    sys.exit(main())
