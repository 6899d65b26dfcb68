"""Entry point for ``python -m statustide`` and ``spark-submit``."""

from statustide.cli import main

if __name__ == "__main__":
    main()
