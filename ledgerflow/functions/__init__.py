"""Column expressions: account-key readings, CSV and JSON encodings, UTF-8 decoding, strict number parsing and content ids."""
