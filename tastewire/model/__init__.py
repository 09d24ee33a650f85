"""Training, storage, querying and evaluation of the factor model."""
