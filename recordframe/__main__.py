import sys

from recordframe.cli import main

sys.exit(main())
