"""Distributed random forests and gradient boosting on partitioned data.

Splits are chosen from label sums aggregated across all partitions, as in PLANET (Panda et al.,
VLDB 2009). All fits in a hyperparameter grid, across all folds, share the same passes over the
data. Spark ML repeats those passes for every fit and collects every node of a deep forest in one
process, which makes a full grid search impractical even for small tables.
"""
