"""Entry point for ``python -m kithgraph`` and for ``spark-submit``."""

import logging
import sys

from kithgraph.cli import main

if __name__ == "__main__":
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("kithgraph").setLevel(logging.INFO)
    sys.exit(main())
