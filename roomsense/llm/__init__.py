"""Preparing text corpora for language-model training.

Ten jobs over tables of documents, web pages and benchmark items: language-model
scoring, web archives, source mixing, benchmark decontamination, quality rules,
secret scans, main-text extraction, line and near-duplicate removal, and
sharding.  Every operator takes DataFrames and returns a DataFrame;
:mod:`roomsense.llm.queries` applies them to tables stored under one folder.

Shared rules for odd input: a null text counts as empty, a null id is an
ordinary value, repeated rows are processed one by one, and an input column
named like an output column is replaced by the output.
"""
