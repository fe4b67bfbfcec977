"""Unsupervised detectors fitted and applied as Spark jobs.

Each detector scores rows of a DataFrame holding a ``features`` array<double>
column (higher means more anomalous).  Fitting touches a bounded amount of data
per task (tree samples, training shards, an SVM gradient); only model parameters
reach the driver, and scoring runs in Arrow batches on the executors with the
model broadcast.
"""
