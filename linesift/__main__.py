"""``python -m linesift``: run one job and save its result (see ``linesift.cli``)."""

import sys

from linesift.cli import main

sys.exit(main())
