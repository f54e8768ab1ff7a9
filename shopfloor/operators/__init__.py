"""DataFrame-to-DataFrame operators: profiling, star construction, validation and reporting."""
