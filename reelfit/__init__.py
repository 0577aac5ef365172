"""reelfit: movie-rating regression on Spark DataFrames.

Parses dirty rating and labelled-vector text, fits linear (gradient descent),
regression-tree, boosted-tree, random-forest and isotonic models, scores
held-out rows, measures five regression metrics and renders console-style
reports. Every step is a DataFrame plan; only model state and aggregates
reach the driver.
"""

__version__ = "0.1.0"
