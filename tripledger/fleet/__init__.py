"""Batch metrics over ride-request and vehicle telemetry events."""
