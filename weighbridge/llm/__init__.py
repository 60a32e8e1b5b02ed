"""Prepare text for training language models: score, deduplicate, decontaminate, format and tokenise it.

The operators follow two conventions for edge cases. Row-wise operators return one row per input row, regardless of its
id. Operators that compare rows treat the id as the primary key, as described in `deduplicate_by_id`. An added column
replaces any input column of the same name, and empty input produces empty output.

Operators that use Python lower `spark.sql.execution.arrow.maxBytesPerBatch` to 2 MB for the rest of the session, since
Spark reads that setting only at execution time. Text is never truncated: a text above the limit gets its own batch, and
its task needs roughly 20 times the text's size in memory.
"""

from weighbridge.session import register_module_by_value

register_module_by_value(__name__)
