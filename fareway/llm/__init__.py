"""Training-data preparation: token counts, encoding, sharding, filters and de-duplication of texts."""
