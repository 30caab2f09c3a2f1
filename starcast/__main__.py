"""Run a job with ``python -m starcast`` or by passing this file to ``spark-submit``."""

from starcast.cli import main

if __name__ == "__main__":
    main()
