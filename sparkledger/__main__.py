"""Entry point for `python -m sparkledger` and for spark-submit."""

from sparkledger.cli import main

if __name__ == "__main__":
    main()
