import sys

from lingomart.cli import main

sys.exit(main())
