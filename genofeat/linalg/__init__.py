"""Multiplication of sparse record vectors by dense matrices, shared by the learning jobs."""
