import sys

from kickstand.cli import main

sys.exit(main())
