"""Sinks for data exported from the warehouse: exchange files, archives and messages."""
