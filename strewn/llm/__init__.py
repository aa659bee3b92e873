"""Operations on text corpora that become training data.

Documents are rows of ``(doc_id, text, ...)``.  Each module holds one
operation with a general interface and, at its end, the job that applies it to
a folder of tables.
"""
