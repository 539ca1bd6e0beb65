"""Ready-made jobs over the measurement, species, housing, passenger, roster
and employee tables.

Each job is a function of ``(spark, data_dir)`` (or of paths, for jobs over
delivered files) that returns a DataFrame. Most modules also hold ``*_SQL``
constants: the same result stated in plain SQL over tables registered under
their own names, used by the tests as a reference.
"""
