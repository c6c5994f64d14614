"""Readers of the warehouse, the maps and the supplied side tables."""
