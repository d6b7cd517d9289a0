"""Table-agnostic DataFrame steps shared by the registry analyses."""
