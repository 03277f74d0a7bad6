"""Preparing a text corpus for training language models: filtering, deduplication, mixing, formatting and sharding.

Most operators take a DataFrame with an integer `doc_id` and a `text` column, and return every input row with result
columns added. A result column overwrites an input column of the same name; all other columns pass through, regardless
of name. Null text is treated as empty, text is never truncated on read, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
