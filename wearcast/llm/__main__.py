"""Run a corpus job from the command line."""

import sys

from wearcast.cli import main
from wearcast.llm import jobs

if __name__ == "__main__":
    sys.exit(main(modules=[jobs]))
