"""Plans of the basketry package."""
