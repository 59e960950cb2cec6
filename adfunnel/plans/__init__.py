"""Jobs over a folder of input tables: each takes (spark, tables_dir) and returns a DataFrame.

Jobs that keep state (a registry, a keyed report table, landed partitions)
write it into a fresh run folder of the session's workspace and return what
they wrote, read back.
"""
