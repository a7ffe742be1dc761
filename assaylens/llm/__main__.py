"""Entry point for ``python -m assaylens.llm`` and ``spark-submit``."""

import sys

from assaylens.llm.cli import main

sys.exit(main())
