"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Common optional arguments:

``output_dir``
    Directory for the job's output tables. Defaults to a scratch directory under
    ``spark.checkpoint.dir`` that exists for the lifetime of the application.
``model_dir``
    For scoring jobs, the directory to load models from; defaults to the data directory. For
    training jobs, the directory to save models to; defaults to a scratch directory.
``feed``
    For streaming jobs, the landing directory to read and the rate at which to read it.
    If omitted, the stored table is replayed.
"""
