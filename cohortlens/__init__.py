"""Spark analytics for exam and questionnaire data.

The library cleans respondent-level answer tables, rolls them up into
per-course feature matrices and answers three questions over them: what
drives a course's score (linear and random-forest regression), which courses
resemble each other (k-means and PCA) and which answers occur together
(frequent itemsets and association rules). Every step is a Spark DataFrame
job, so the same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
