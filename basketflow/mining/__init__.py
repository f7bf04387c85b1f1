"""Market basket analysis: item co-occurrence mining and the recommendations derived from it."""
