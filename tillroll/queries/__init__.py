"""Entry points for every library operation. Each takes a SparkSession and a data folder and returns a DataFrame.

The CLI runs these functions. See `dataset` for the folder layout. Functions that write results also take an
`output` folder; without one they write to scratch space, which lasts for the lifetime of the application.
"""
