"""DataFrame transformations that are independent of table storage.

An operator that updates a table takes its current rows and returns the updated rows.
"""
