"""`python -m payrisk <module>.<function> <base_dir> ...` runs one job (see payrisk.cli)."""

import sys

from payrisk.cli import main

sys.exit(main())
