import sys

from skytally.cli import main

sys.exit(main())
