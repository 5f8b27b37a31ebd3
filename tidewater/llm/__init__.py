"""Jobs that prepare text for training language models.

Each module holds one operator with a general interface and, beside it, the query that
applies it to a folder of Parquet tables. Nothing outside this subpackage imports it.
"""
