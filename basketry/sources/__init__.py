"""Sources of the basketry package."""
