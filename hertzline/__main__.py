"""Entry point for ``python -m hertzline`` and for spark-submit."""

import sys

from hertzline.cli import main

if __name__ == "__main__":
    sys.exit(main())
