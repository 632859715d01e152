"""sparkprep: data preparation on Apache Spark.

Classifies tables as cross-sectional, time series or panel; profiles every
column and chooses how to fill, scale and treat it, logging each decision;
enriches a base table through audited left joins; and turns document
collections into term tables with counts, part-of-speech tags, TF-IDF
weights and sentiment labels.

Every operator is a function from DataFrame to DataFrame.  Adaptive
operators first *fit* (one wide aggregate whose small result reaches the
driver) and then *transform* (lazy column expressions with the fitted values
as literals), so the number of Spark jobs depends on the number of stages,
not on the number of columns or rows.
"""

__version__ = "0.1.0"
