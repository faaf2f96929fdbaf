"""The star schema and its views, as DataFrame plans over the source tables."""
