"""Structured Streaming jobs: telemetry resampling, lap-record scoring, lap monitoring."""
