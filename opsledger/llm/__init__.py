"""Training-data operators: deduplication, tokenising, packing, formatting and filtering of documents."""
