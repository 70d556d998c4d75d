"""DataFrame operators: landing de-duplication and ranking, reshaping, set operations,
generated rows, ordered neighbours and data-quality checks."""
