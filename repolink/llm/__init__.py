"""Operators that preprocess text for language model training.

Most take *documents*: a DataFrame with a bigint ``doc_id``, a string ``text`` and any other
columns. Ids may be null or duplicated, and texts may be null, empty or very long; each operator
documents how it handles these cases. Texts are never truncated, and empty input gives empty output.

Extra columns never affect the result, whatever their names. Reports drop them, filters pass them
through unchanged, and an operator that adds a column overwrites any column of the same name.
"""
