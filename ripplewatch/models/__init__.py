"""Training, scoring and persistence for the detector, classifier and remaining-life regressor.

Trainers are ``pyspark.ml`` estimators and models are transformers, so they can be chained in a
``Pipeline`` that accepts param maps and can be saved; see :mod:`.stages`. Each model directory
stores versioned plain Parquet tables; see :mod:`.store` and :mod:`.versions`.
"""
