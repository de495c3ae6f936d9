"""Language and toxicity classifiers based on hashed character n-grams."""
