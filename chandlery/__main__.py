import sys

from chandlery.cli import main

sys.exit(main())
