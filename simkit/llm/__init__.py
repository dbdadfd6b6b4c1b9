"""Training-data preparation: tokenising, deduplication, filtering, mixing and packing of documents.

Every operator takes and returns DataFrames. ``documents`` tables have the
columns ``doc_id, text, lang, source, n_chars``; operators need only the ones
their docstring names, keep or ignore the rest, and read whole texts.
"""
