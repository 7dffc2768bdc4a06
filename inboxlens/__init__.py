"""inboxlens: email-marketing analytics on Spark.

Bronze feeds (sends, a send stream, interactions, delivery-server reports,
form posts, subscribers and link tables) are cleaned into silver tables,
scored for data quality and summarised into gold marts and a reporting star
schema.  Every transform is a plain ``DataFrame -> DataFrame`` function; the
functions named after a report (``churn_risk``, ``campaign_insights`` ...)
take ``(spark, tables_dir)`` and read the feeds from Parquet files in
``tables_dir``.
"""

__version__ = "0.1.0"
