"""Column functions: text cleanup, address parsing, similarity and phonetic keys."""
