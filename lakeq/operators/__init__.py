"""DataFrame-to-DataFrame operators: quality, cleaning, analytics, versions, landing."""
