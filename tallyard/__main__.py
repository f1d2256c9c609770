"""Entry point for ``python -m tallyard`` and ``spark-submit``."""

import sys

from tallyard.cli import main

sys.exit(main())
