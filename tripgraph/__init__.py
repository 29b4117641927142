"""tripgraph: bike-share trip and graph analytics on Spark DataFrames.

Operators take and return DataFrames and never collect rows; iterative graph
jobs bring only convergence counts back to the Spark driver.
"""

__version__ = "0.1.0"
