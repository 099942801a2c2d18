"""Jobs over a folder of stored tables.

Every job takes ``(spark, root)``, where ``root`` holds one
``<table>.parquet`` per table, and returns a DataFrame.  Jobs whose purpose
includes writing a table write it under the session's shared checkpoint
folder and return the written table read back.
"""
