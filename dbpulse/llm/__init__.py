"""Text corpus preparation: sharding, filtering, de-duplication, tokens, packing."""
