"""Functions of the basketry package."""
