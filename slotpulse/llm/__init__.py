"""Text-corpus operators for preparing language-model training data.

Each module holds one operator over a table of documents (or pages, or
conversations); ``jobs`` applies them to a folder of stored tables. Operators
read only the columns they name, so extra columns never clash, and every one
states what it returns for null ids, null texts and repeated rows.
"""
