"""Text preprocessing for language-model training: archives, filters, deduplication and packing.

*Documents* are a DataFrame with an integer `doc_id` and a `text`; *pages* have `page_id`, `url` and
`html`; *embeddings* have `vec_id`, `embedding` and `label`. Operators read only their documented
columns, so extra columns never affect them, regardless of name. Functions named `drop_...` filter
rows and preserve all input columns. Throughout the package, null text is treated as empty, texts
are never truncated, and empty input produces an empty result with the usual schema.

Nothing outside this package depends on it.
"""
