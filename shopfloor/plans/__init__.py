"""Multi-step jobs that load, merge and publish the star and its reporting datasets."""
