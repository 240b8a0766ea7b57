"""Entry point for ``python -m zoneflow`` and ``spark-submit``."""

import sys

from zoneflow.cli import main

sys.exit(main())
