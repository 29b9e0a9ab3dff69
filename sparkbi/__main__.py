"""Entry point for ``python -m sparkbi`` and ``spark-submit``."""

from sparkbi.cli import main

if __name__ == "__main__":
    main()
