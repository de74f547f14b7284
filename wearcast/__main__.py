import sys

from wearcast.cli import main

sys.exit(main())
