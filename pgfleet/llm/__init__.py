"""Operations for preparing language-model training data from a corpus.

Every operator takes and returns Spark DataFrames; ``queries`` binds them to
the tables of a data folder.
"""
