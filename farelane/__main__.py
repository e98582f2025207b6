import sys

from farelane.cli import main

sys.exit(main())
