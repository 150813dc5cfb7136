"""Streaming of the basketry package."""
