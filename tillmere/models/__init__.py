"""Predictive models. To avoid data leakage, predictions after a cutoff use only order lines timestamped before it."""
