"""Entry point for ``python -m celltrail`` and ``spark-submit``."""

import sys

from celltrail.cli import main

sys.exit(main())
