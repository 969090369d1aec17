"""Analyses and jobs, with one package per domain. Each package has the same modules:

``analysis``
    Batch DataFrame transformations. Input parameters are named after the source feeds.
``jobs``
    Entry points that read named inputs, write tables to an output directory and return the result.
    Those that take a ``pace`` are streaming jobs, which resume where their last run stopped.
``queries``
    Wrappers that run each analysis or job with its default settings on a directory of tables:
    ``(spark, data_dir)``.
``sql``
    Reference SQL that defines each query's expected result for the tests.
"""
