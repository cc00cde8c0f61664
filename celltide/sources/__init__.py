"""Readers that parse raw files and messages into typed rows."""
