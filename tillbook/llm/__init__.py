"""Operators that turn raw pages, documents and chat logs into training data.

A document table has the columns `doc_id` and `text`. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Every row is treated as a document, including duplicate rows and rows with a null ID.
- Extra columns pass through, unless an output column of the same name overwrites them.
- Empty input produces an empty result with the same output schema.

The rest of the library does not depend on this package.
"""
