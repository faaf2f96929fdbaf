"""Machine learning models trained on the marketplace's tables: delivery, freight, categories, demand and buyers."""
