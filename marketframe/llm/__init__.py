"""Preparation of text corpora for language-model training.

Every module holds one operator: functions from DataFrames to a DataFrame with
their own parameters.  ``marketframe.llm.queries`` applies them to the tables
``documents``, ``pages``, ``benchmark`` and ``labels`` below a root folder.
"""
