"""Column expressions: output rendering, key normalisation and byte codecs.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path.
"""
