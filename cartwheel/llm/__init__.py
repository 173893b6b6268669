"""Operators for preparing language-model training corpora.

Every operator takes DataFrames and column names and returns a DataFrame;
:mod:`cartwheel.llm.queries` applies them to the corpus tables of a folder.
"""
