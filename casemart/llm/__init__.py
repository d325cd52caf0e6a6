"""Operators that preprocess a text corpus for language model training.

Input documents are a DataFrame with a bigint `doc_id` column and a `text` column. Words are
delimited by ASCII whitespace (space, and tab through carriage return). Documents are processed
whole, so task memory scales with the longest one. Nothing else in the library depends on this
package.
"""
