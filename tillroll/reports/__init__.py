"""Reports over the cleaned sales table. Each report takes the table as a DataFrame and returns a DataFrame.

Unless documented otherwise: revenue is the amount before discount; sums and averages ignore nulls; null keys form
their own group; sorted reports put nulls last and break ties by grouping key; strings are not normalized.
"""
