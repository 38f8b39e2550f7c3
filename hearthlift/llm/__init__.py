"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and encoding.

Operators take DataFrames and input column names, and all follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Input text is never truncated.
- Other columns are never read, regardless of name. Operators that add columns overwrite existing columns of the same
  name; operators that only filter, duplicate or rewrite rows pass all other columns through unchanged.
- Empty input produces an empty result with the usual schema.
- Results are independent of partitioning and retries. Intermediate tables are stored in ``spark.checkpoint.dir``.
"""

from hearthlift.execution import register_pickle_by_value

register_pickle_by_value(__name__)
