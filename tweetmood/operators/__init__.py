"""DataFrame -> DataFrame steps of the training and scoring jobs."""
