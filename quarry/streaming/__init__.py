"""Streaming versions of the stateless encoders."""
