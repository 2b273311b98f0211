"""Flight-lake jobs and queries built from the general operators."""
