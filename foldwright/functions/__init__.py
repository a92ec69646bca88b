"""Image header expressions, and the numpy arithmetic that runs inside tasks."""
