"""Readers for the landed tables and the series / battery input channels."""
