"""Parsing and cleaning of incoming lines, files and messages."""
