"""Gradient-boosted trees with L1 and L2 leaf regularization, which MLlib's trees lack.

Training is a sequence of Spark aggregations over cached, partitioned rows: one per tree level,
shared by all models that are trained together. The objective follows Chen and Guestrin (2016).
"""
