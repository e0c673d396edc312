"""parcelflow: shipment-event analytics on Spark.

Order-item exports become typed shipment events, events travel through a
message topic, and each micro-batch of the topic is summarised into
per-carrier, per-category, per-city, per-route and per-hour tables that
roll up into delivery KPIs and top-k reports.  Everything is expressed with
DataFrame, Spark SQL and Structured Streaming built-ins so that Catalyst
plans it and the same code runs on a laptop or a large cluster.
"""

__version__ = "0.1.0"
