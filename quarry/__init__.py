"""quarry: table analytics as Spark DataFrame jobs.

Tidying and reshaping, frequency and top-k reports, text and HTML record
extraction, association rules, graphs as sparse matrices, least squares,
logistic regression, k-means, principal components and chart statistics,
each written as DataFrame-in, DataFrame-out operators that run on Spark.
"""
