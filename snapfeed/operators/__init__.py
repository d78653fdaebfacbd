"""DataFrame operators: versioned tables, corrections, feed structure and checks, history, profiles."""
