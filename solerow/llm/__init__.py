"""Operators that turn a raw corpus into training data for language models.

All operators follow these conventions. See each docstring for operator-specific behavior.

- IDs are integers. Null text is treated as empty, and text is never truncated.
- Operators read only the specified columns, so other column names never collide with internal
  ones. The ``drop_*`` and ``redact_*`` functions pass all other columns through unchanged.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
  Operators that need them materialize them eagerly when called.
"""
