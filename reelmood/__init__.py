"""Movie sentiment on Spark: extract crawled reviews, train a model and score reception in posts."""

__version__ = "0.1.0"
