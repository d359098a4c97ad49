"""Batch jobs over the warehouse.

Each job is a function that takes a SparkSession and the folder containing the warehouse tables, and
returns a DataFrame. All other inputs are keyword arguments. Jobs that persist their result accept an
``output`` folder, which defaults to a new folder in the shared workspace.
"""
