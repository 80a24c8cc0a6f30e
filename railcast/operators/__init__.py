"""DataFrame -> DataFrame operators of the delay pipeline."""
