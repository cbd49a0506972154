"""Readers of the input tables and of the landed feed and catalogue files."""
