"""The star schema warehouse: constraints, catalog objects and load jobs."""
