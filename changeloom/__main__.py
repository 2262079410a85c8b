"""Submit this file, or run ``python -m changeloom``, to start the sync."""

import sys

from changeloom.app import main
from changeloom.reporting import log_to_console

if __name__ == "__main__":
    log_to_console()
    sys.exit(main())
