"""Operations on text corpora: extraction, filtering, deduplication, tokenisation, scoring and sharding."""
