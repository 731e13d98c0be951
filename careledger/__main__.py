"""Entry point for ``python -m careledger`` and for ``spark-submit``."""

from careledger.cli import main

if __name__ == "__main__":
    main()
