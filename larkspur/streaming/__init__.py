"""Structured Streaming jobs over telemetry and transition logs."""
