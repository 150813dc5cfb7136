"""Operators of the basketry package."""
