"""Batch jobs for the taxi, food-delivery and customer warehouse.

Each module has two kinds of function. Those that take DataFrames, tables or paths implement the
core logic and are called by scheduled jobs. Those that take ``(spark, data_dir)`` run a job end to
end on a folder of raw feeds, write any output to scratch storage, and return the result.
"""
