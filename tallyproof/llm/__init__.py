"""Operators that turn web pages and documents into training data for language models.

All operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 is decoded as U+FFFD. Texts are never truncated.
- Every input row produces a result, so duplicates are preserved and empty input produces empty output.
- Extra columns pass through unless documented otherwise. Output columns overwrite input columns of the same name.
"""
