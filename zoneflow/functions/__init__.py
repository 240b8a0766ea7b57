"""Native column expressions that run entirely in the JVM, with no Python UDFs.

The ``*_sql`` functions build the large expressions shared by all jobs as SQL strings. This takes
a single Py4J call, whereas the Column API would need thousands.
"""
