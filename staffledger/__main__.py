"""Entry point for ``python -m staffledger``."""

from staffledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
