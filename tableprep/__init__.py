"""Clean, audit and normalize related tables on Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources`` readers and
writers, and ``models`` predictive models. ``plans`` and ``streaming`` compose them into the jobs that turn
an online shop's raw exports into a validated, normalized warehouse.
"""
