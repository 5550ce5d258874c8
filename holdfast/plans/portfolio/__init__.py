"""Cross-business analyses and reports."""
