"""Column-level building blocks: tolerant parsers and shared expressions."""
