"""Readers and writers for stored tables, landed archives, listing pages and exports."""
