"""Operators that turn raw documents and web pages into training data.

Each module holds one operator with a general interface over DataFrames;
``queries`` applies them to the tables of an input folder.
"""
