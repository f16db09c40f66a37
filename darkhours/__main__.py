"""CLI entry point for ``python -m darkhours`` and ``spark-submit``."""

import sys

from darkhours.cli import main

sys.exit(main())
