"""Training-data jobs: text classifiers, filters, deduplication, formatting and sequence packing."""
