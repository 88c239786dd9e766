"""Lets pytest import the package from a source checkout (pytest puts this folder on sys.path)."""
