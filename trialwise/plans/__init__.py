"""Registry analyses composed from the operators; each returns a lazy DataFrame."""
