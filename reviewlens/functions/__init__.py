"""Column-level building blocks: text cleaning, tokens and hashed features."""
