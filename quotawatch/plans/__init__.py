"""Batch jobs. Each takes a session and the folder of input tables, and returns a DataFrame.

Jobs that write take the location as ``store_dir`` or ``out_dir``. Without one they write to
scratch space, where the result lasts as long as the application.
"""
