"""Training-corpus preparation: filters, de-duplication, scoring and tokenization of documents.

Every operator takes a DataFrame of documents and the names of its id and text
columns; the functions named for a result take (spark, tables_folder).
"""
