"""Training-data preparation: filters, near-duplicate joins, mixing, packing and archives."""
