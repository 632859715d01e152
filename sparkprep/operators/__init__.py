"""DataFrame operators: profiling, imputation, scaling, outliers, joins, text."""
