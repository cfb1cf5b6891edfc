"""churnscope: retention analytics on entity-by-period tables, built on Spark DataFrames.

The library cleans and repairs a policy-year panel, derives treatment and model
features, segments customers, fits discrete-time and forest survival models and a
hierarchical Bayesian hazard, and scores them with censoring-aware metrics.  Every
operator is a function from DataFrames to a DataFrame so that Catalyst plans the
whole job; only model-sized state (coefficients, prototypes, split statistics)
ever reaches the Spark driver.
"""

__version__ = "0.1.0"
