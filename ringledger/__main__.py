"""Entry point for ``python -m ringledger`` and ``spark-submit``."""

from ringledger.cli import main

if __name__ == "__main__":
    main()
