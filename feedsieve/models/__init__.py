"""Statistical models of baseline feed behaviour.

Each model is fitted from grouped counts, sums or medians, so training is deterministic and takes
only a few aggregations.
"""
