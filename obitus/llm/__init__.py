"""Operations for preparing language-model training data: deduplication,
filtering, scoring, masking checks, tokenization and web archives.

Every operator takes and returns DataFrames.  ``queries`` holds one function
of ``(spark, folder)`` per operator, applied to the folder's tables.
"""
