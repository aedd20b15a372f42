"""Ancestry classifiers and unsupervised models of population structure."""
