"""Training-data operators over text corpora and embeddings.

Every operator takes a DataFrame and returns a DataFrame; ``queries``
applies each one to a folder of Parquet tables.  Nothing else in the
library imports this subpackage.
"""
