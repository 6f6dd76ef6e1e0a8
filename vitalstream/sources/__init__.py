"""Inputs: stored tables, change-envelope decoding, snapshot publishing and topic routing."""
