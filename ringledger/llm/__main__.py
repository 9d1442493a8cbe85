"""Entry point for ``python -m ringledger.llm`` and ``spark-submit``."""

from ringledger.llm.cli import main

if __name__ == "__main__":
    main()
