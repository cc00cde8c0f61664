"""Generic, skew-tolerant DataFrame operators with no telemetry-specific logic."""
