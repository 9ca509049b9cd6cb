"""Jobs that load their input tables from ``data_dir``, apply transformations and return the result.

Jobs that write output take an ``output_dir``. If it is omitted, they write to a temporary directory under
``spark.checkpoint.dir`` that exists for the lifetime of the application.
"""
