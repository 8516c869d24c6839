"""Command-line interface. Run ``python -m chandlery --help`` for usage."""

from chandlery.cli.parser import main

__all__ = ["main"]
