"""Entry point for ``python -m ripplewatch``."""

from ripplewatch.cli import main

main()
