"""Iterative machine learning: k-means, logistic regression and matrix factorisation."""
