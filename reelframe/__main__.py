"""``python -m reelframe <movies> <genres> <ratings> <output-folder>``: run the five analyses."""

import sys

from reelframe.plans.cli import main

sys.exit(main())
