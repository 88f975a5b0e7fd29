"""Operations on text corpora: deduplication, filtering, extraction, mixing and packing."""
