"""Run as `python -m feedmill COMMAND`, or pass this file to spark-submit."""

import sys

from feedmill.cli import main

sys.exit(main())
