"""CLI entry point for ``python -m latebird``, also usable as the spark-submit application file."""

import sys

from latebird.cli import main

sys.exit(main())
