"""General DataFrame operators; they take column names as arguments and know
nothing of flights."""
