"""Training-data operators over a table of documents.

Every operator takes a DataFrame with ``doc_id`` and ``text`` (further columns
are allowed and ignored unless stated) and returns a DataFrame. Work in Python
runs inside tasks on Arrow batches; grouping, joining and sorting are Spark's.
``queries`` holds one job per operator over a folder of tables.
"""
