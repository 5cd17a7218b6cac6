"""``python -m tailrisk``: see ``tailrisk.cli``."""

import sys

from tailrisk.cli import main

sys.exit(main())
