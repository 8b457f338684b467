"""Entry point for `python -m tripstrata` and spark-submit."""

import sys

from tripstrata.cli import main

sys.exit(main())
