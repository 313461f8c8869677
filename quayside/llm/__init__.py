"""Text preprocessing for language-model training: archiving, filtering, deduplication, tokenization and packing.

Operators read only the columns named in their docstrings. Those that return their input rows pass all other columns
through unchanged, regardless of name. Empty input produces empty output, and null text is treated as an empty string.
The rest of Quayside does not depend on this package.
"""
