"""Model fitting and scoring as Spark jobs.

MLlib estimators are used where they compute the same thing (least squares,
logistic regression, random forests, gradient-boosted trees).  The small
recurrent networks are trained by data-parallel model averaging: every round
broadcasts the weights, each partition runs mini-batch Adam over its own rows
in NumPy (inside ``mapInPandas``), and the driver averages the returned
weights by row count.  The driver only ever holds weights and losses.
"""
