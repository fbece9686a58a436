WITH ${similar_pairs}
FROM similar_pairs
