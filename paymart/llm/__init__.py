"""Operators that turn a web crawl into LLM training data. Nothing else in the library depends on them."""
