"""Entry point for ``python -m studyhall`` and for ``spark-submit``."""

from studyhall.cli import main

if __name__ == "__main__":
    main()
