"""Command-line interface with one subcommand per job or report."""

from darkhours.cli.parser import main

__all__ = ["main"]
