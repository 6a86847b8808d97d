"""Jobs that prepare text corpora for training language models.

Each module holds one operator and its ``<name>_job(spark, data_dir)`` form,
which reads the tables ``documents``, ``labels``, ``pages`` or ``embeddings``
and uses production parameters. Nothing else in the library imports this
subpackage.
"""
