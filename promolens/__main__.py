"""Entry point for ``python -m promolens`` and ``spark-submit promolens/__main__.py``."""

from promolens.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
