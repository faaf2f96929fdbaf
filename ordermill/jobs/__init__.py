"""End-to-end jobs that read source data and write results. Run them with ``python -m ordermill``."""
