"""Command-line entry point: ``python -m hazemart --help``."""

from hazemart.cli import main

main()
