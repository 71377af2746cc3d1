"""Customer segmentation and lifetime-value forecasting on Spark.

The library turns an omnichannel retailer's customer snapshot and raw order
event log into RFM segments, campaign audiences, BG/NBD and Gamma-Gamma model
fits, purchase forecasts and discounted customer lifetime values.  Every step
is a ``DataFrame -> DataFrame`` function that composes with ``df.transform``;
model fitting runs as Spark aggregations and only a handful of parameters ever
reach the Spark driver.

Packages:

* ``omnicrm.sources``   -- reading, typing and validating the raw tables; CSV sinks
* ``omnicrm.functions`` -- column expressions (dates, channels, special functions)
* ``omnicrm.operators`` -- profiling, quantiles, RFM, audiences, models, order analytics
* ``omnicrm.plans``     -- end-to-end jobs that read a table folder and write results
* ``omnicrm.streaming`` -- Structured Streaming jobs over the order event log
"""

__version__ = "0.1.0"
