"""Domain-agnostic relational operators, each designed to handle heavily skewed keys."""
