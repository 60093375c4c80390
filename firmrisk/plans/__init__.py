"""The jobs. Each takes a session and the folder of the input tables, and returns a DataFrame.

A job that also writes tables takes `output`, their folder. Beside most modules, `<module>_sql`
states the same results independently as DuckDB SQL, which the tests compare them with.
"""
