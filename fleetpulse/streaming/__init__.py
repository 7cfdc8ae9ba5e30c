"""Structured Streaming forms of the change feed, the alert loop, the gate and the alert feed."""
