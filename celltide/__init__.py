"""Batch, streaming and machine-learning jobs for mobile-network telemetry on Spark."""

from celltide.session import build_session
from celltide.storage.warehouse import Extract, Warehouse

__all__ = ["Extract", "Warehouse", "build_session"]
