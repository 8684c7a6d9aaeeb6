"""Operators that turn raw web text into language-model training data.

Each module holds one operator over any DataFrame with the named columns;
``jobs`` applies them to the tables of a folder. Nothing outside this package
imports it.
"""
