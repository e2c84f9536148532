"""Operators that prepare training data for language models. Nothing else in the library depends on them.

All operators follow the same conventions. Null text is treated as empty. Input columns that an operator does not
reference never affect its result, and added columns overwrite input columns of the same name. Empty input produces
empty output. Intermediate results are written to shared storage, so operators tolerate executor loss at any time.
"""
