"""Models trained on the labelling service's responses and on market prices.

The number of categories and machines grows with the data, which rules out a dense feature-by-class
matrix on a single node. Each model is therefore a table: it is trained with a few aggregations,
applied with a join, and saved with a table write.
"""
