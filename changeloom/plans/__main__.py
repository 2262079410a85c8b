"""Run a built-in job: ``python -m changeloom.plans JOB DATA_DIR OUTPUT``."""

from changeloom.plans.catalog import main
from changeloom.reporting import log_to_console

if __name__ == "__main__":
    log_to_console()
    main()
