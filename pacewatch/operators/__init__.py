"""Generic DataFrame operators that Spark lacks, or whose built-in versions suffer from data skew.

The operators are domain-independent. Each distributes hot keys across multiple tasks while
still returning exact, complete results.
"""
