"""Entry point for ``python -m tickbars`` and ``spark-submit``."""

from tickbars.cli import main

if __name__ == "__main__":
    main()
