"""Operators that turn raw text corpora into training data.

Each module holds one operator that takes and returns DataFrames; ``queries``
applies them to the tables of one data folder.
"""
