"""Command-line interface: ``tillhouse <command> <warehouse> [arguments]``."""
