"""Column expressions: strict JSON fields, tokenizers and UTC buckets."""
