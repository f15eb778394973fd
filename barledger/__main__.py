import sys

from barledger.cli import main

sys.exit(main())
