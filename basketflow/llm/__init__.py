"""Operations on training text: deduplication, filtering, mixing, tokens, packing and search."""
