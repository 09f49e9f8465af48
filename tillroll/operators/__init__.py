"""DataFrame -> DataFrame analyses, one module per topic.

Operators take DataFrames in the raw or derived shop schemas and return lazy
DataFrames; they read no paths, print nothing and collect no table data.
"""
