"""Readers for the raw feeds and the rule tables, and versioned table sinks."""
