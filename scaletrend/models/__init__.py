"""Predictive models. Most train eagerly when called, and materialise their training data to scratch storage."""
