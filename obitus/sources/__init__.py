"""Readers and writers: register lines, workbook cells, the file catalogue,
map outlines, and Parquet / JSON Lines storage."""
