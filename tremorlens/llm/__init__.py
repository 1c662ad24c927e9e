"""Text and vector operators for preparing language-model training data.

Every operator takes DataFrames and returns DataFrames.  Python code runs
inside tasks on Arrow batches; Spark partitions, shuffles and stores the work.
"""
