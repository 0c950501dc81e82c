"""Text corpus preparation for language model training: scans, filters, deduplication, mixing, packing.

Every operator takes a DataFrame of documents with an integer `doc_id` and a `text` column. Unless its
docstring states otherwise:

* Null text is treated as an empty string, and text is never truncated.
* Columns that an operator does not document are ignored, regardless of their names.
* Each row gets its own result, even if its id is null or duplicated. Null ids sort last.
* Empty input produces empty output.
"""
