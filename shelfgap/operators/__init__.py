"""DataFrame transformations. Publishing the results is left to jobs."""
