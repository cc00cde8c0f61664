"""The speed layer: Structured Streaming jobs that can stop and resume at any point."""
