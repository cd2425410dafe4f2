"""CLI entry point. Run `python -m keepline`, or pass this file to spark-submit."""

import sys

from keepline.cli import main

sys.exit(main())
