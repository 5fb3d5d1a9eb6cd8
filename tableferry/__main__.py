"""Run with ``python -m tableferry``, or pass this file to ``spark-submit``."""

import sys

from tableferry.cli import main

sys.exit(main())
