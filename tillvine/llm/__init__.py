"""Training data preparation for language models: corpus cleaning, scoring, mixing and encoding.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
Words are delimited by ASCII whitespace. Nothing else in the library depends on this
package.
"""
