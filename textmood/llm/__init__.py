"""LLM training data preparation: filtering, deduplication, pseudonymization and tokenization.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Unless documented otherwise:

- null text is treated as an empty string, and an empty DataFrame produces an empty DataFrame;
- text is processed without truncation, regardless of length;
- each input row produces one output row, including duplicates and rows with a null ID;
- extra columns pass through, but are overwritten by output columns with the same name.

A *word* is a run of characters other than space, tab, line feed, vertical tab, form feed and carriage return.
"""
