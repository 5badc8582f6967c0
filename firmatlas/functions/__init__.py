"""Column expressions for the registry's strings, ids, dates, amounts and addresses."""
