"""Models trained on the shop's tables.

Models that grow with the data, such as those with one weight per brand or word, are represented as DataFrames and
applied with a join. Only fixed-size models are fitted with Spark MLlib.
"""
