"""Row-level column expressions for genotypes, words, labels, bags of words and probabilities."""
