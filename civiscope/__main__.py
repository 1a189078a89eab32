"""Entry point for ``python -m civiscope``, and the application file for ``spark-submit``."""

import sys

from civiscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
