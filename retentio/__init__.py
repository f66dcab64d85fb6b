"""retentio: customer-retention analytics on Spark.

Dirty customer and transaction extracts go through landing, cleaning, fuzzy
standardisation, silver tables and a customer × product RFV cube, with
quality checks and business reports along the way.  Every job is a function
of ``(spark, tables_dir)`` in :mod:`retentio.plans.queries`.
"""
