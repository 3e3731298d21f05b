"""Column-expression building blocks: text cleaning, well-id rules and rule tables."""
