"""Prepare text corpora for language-model training: extract, filter, deduplicate, tokenize.

Unless documented otherwise, operators take a DataFrame with the columns ``doc_id`` and ``text``.
Null text is treated as empty, a null id is treated as a regular id, and empty input produces empty
output. Extra columns never affect the result, regardless of their names: operators that describe
documents drop them, and operators that filter or rewrite documents pass them through.

Most operators scan their input several times to avoid a shuffle, so pass a stored table or a
checkpointed DataFrame. This also ensures that a retried task sees the same rows in the same order.
"""
