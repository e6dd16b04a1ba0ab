"""Entry point for ``python -m fareledger`` and ``spark-submit``."""

from fareledger.cli import main

if __name__ == "__main__":
    main()
