"""Column expressions: text cleaning, match keys, parsing, fuzzy scoring."""
