"""Complete jobs over the register-log, word-list and free-text data."""
