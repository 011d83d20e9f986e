"""DataFrame operators: projection, explosion, keyed aggregation, user callbacks."""
