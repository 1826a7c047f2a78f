"""obligo: loan-collection analytics on Apache Spark.

Profiles and cleans customer, obligation, payment, demographic and upstream
score tables, assembles training and scoring frames, fits a one-hot logistic
classifier and exports batch predictions.  Every step is a
DataFrame transformation, so the work is partitioned and shuffled by Spark.
"""

__version__ = "0.1.0"
