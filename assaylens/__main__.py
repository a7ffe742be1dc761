"""Entry point for ``python -m assaylens`` and ``spark-submit``."""

import sys

from assaylens.cli import main

sys.exit(main())
