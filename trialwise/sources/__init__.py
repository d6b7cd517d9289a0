"""Reading the registry tables, delimited deliveries and raw lines."""
