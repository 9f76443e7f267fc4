"""Entry point for ``python -m matwarden`` and for ``spark-submit``."""

from matwarden.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
