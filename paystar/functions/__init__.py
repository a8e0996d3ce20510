"""Column-level rules: parsers, text casing, vocabularies and shared measures."""
