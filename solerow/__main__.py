"""Entry point for ``python -m solerow``."""

from solerow.cli import main

if __name__ == "__main__":
    main()
