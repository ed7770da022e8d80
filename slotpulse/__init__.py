"""slotpulse: parking-slot occupancy analytics on Spark.

Sensors in car parks report one JSON message per reading through a message
broker. slotpulse decodes those messages, attaches each sensor's zone from the
car park's zone-map CSV, and sums occupancy per zone and per car park, either
per processing-time batch or per sensor timestamp. The same DataFrame
transformations serve batch recomputation over stored broker dumps and
Structured Streaming jobs that publish keyed JSON records.

Subpackages:

* ``functions`` - column expressions: message parsing, lenient typing, clocks,
  wire encoding.
* ``sources`` - the broker envelope, feed readers (batch, file stream, Kafka)
  and the zone map.
* ``operators`` - DataFrame -> DataFrame steps: decoding, enrichment, rollups,
  the event-time lateness model, data-quality reports and analytics.
* ``plans`` - runnable jobs over a folder of stored tables, one function per
  job taking ``(spark, data_dir)``.
* ``streaming`` - the streaming occupancy jobs, their sinks and the service
  that runs all five together.
"""

__version__ = "0.1.0"
