"""Histogram-based tree ensembles, any number of which are trained together with one Spark aggregation per level.

The input is a table of *examples*: ``task``, ``stage``, a 64-bit ``key``, features ``x`` and a target ``y``. A task
pairs a learner with a feature set and has one model per stage, trained on the examples from that stage and all
earlier ones. Backtest cutoffs therefore map to stages and share a single binned copy of the data.

Rows are binned once into blocks of bounded size. At each tree level, Spark aggregates histograms by model, node,
feature and bin across all blocks, and splits are chosen from the totals. Sums are integers and random draws are key
hashes, so the trees are deterministic regardless of partitioning, retries or which other models are trained with them.
"""
