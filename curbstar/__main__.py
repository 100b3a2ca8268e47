"""CLI entry point for ``python -m curbstar`` and ``spark-submit``."""

import sys

from curbstar.cli import main

sys.exit(main())
