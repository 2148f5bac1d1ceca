"""Machine learning models: the sequential recommender, item embeddings and shopper clustering."""
