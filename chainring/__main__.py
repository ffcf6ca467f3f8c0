import sys

from chainring.cli import main

sys.exit(main())
