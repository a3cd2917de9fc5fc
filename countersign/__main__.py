"""Entry point for ``python -m countersign`` and spark-submit."""

from countersign.cli import main

if __name__ == "__main__":
    main()
