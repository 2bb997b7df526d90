"""Entry point for ``python -m lakerefine`` and ``spark-submit``."""

import sys

from lakerefine.cli import main

sys.exit(main())
