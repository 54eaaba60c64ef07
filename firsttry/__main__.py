"""Entry point for ``python -m firsttry`` and ``spark-submit``."""

from firsttry.cli import main

if __name__ == "__main__":
    main()
