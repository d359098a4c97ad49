"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Operators take DataFrames and return DataFrames; the jobs in
``queries`` apply them to a directory of tables.

Unless an operator documents otherwise, a documents table requires ``doc_id`` (an integer) and ``text``, and:

* other columns are never read, regardless of their names, and filters pass them through unchanged;
* null text is treated as an empty string, and text is never truncated;
* invalid UTF-8 bytes are decoded as replacement characters;
* every input row produces its own output row, including duplicate rows and rows with a null id;
* an empty input produces an empty result with the usual schema.

Collocations and search compare words as strings; elsewhere, words and shingles are compared by 64-bit hashes.
"""
