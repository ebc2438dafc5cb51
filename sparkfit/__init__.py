"""sparkfit: supervised learning on large Spark tables.

Loads and validates labelled rows, prepares features, splits rows into
training sets and folds, fits and applies linear, polynomial and logistic
regression, exact k-nearest neighbours, naive Bayes and dense networks, and
returns metrics, cross-validation and parameter sweeps as DataFrames.  All
work that grows with the data runs as Spark jobs; only model-sized values
(coefficients, per-class statistics, network weights) reach the driver.
"""

__version__ = "0.1.0"
