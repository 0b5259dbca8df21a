"""Jobs: each reads a store folder and returns the DataFrame of one report.

Every job takes ``(spark, store_dir)`` plus keyword parameters, reads only
the tables it needs, and composes operators. Jobs that change the store
write to a new folder and return what they wrote, read back.
"""
