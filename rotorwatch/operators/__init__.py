"""Generic time-series operators that take and return DataFrames.

Operators take `keys`, the columns that identify a series. Keys are never null, and `keys=[]` treats
the whole input as one series. Spark DataFrames are unordered, so order-dependent operators also
take the `order` columns to sort by.
"""
