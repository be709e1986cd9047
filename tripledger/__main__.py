"""Run the CLI with ``python -m tripledger`` or ``spark-submit``."""

from tripledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
