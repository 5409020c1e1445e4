"""Entry point for ``python -m pacewatch`` and spark-submit."""

from pacewatch.cli import main

if __name__ == "__main__":
    main()
