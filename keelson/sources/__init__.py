"""Readers for captured raw inputs and for landed files."""
