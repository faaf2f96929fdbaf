"""Business reports on sales, logistics, satisfaction and buyers, computed from the source tables."""
